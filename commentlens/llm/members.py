"""Multi-member gzip files on shared storage, with random access to each member by byte range.

Tasks access storage through Arrow filesystems: a mounted directory, HDFS, S3 or GCS.
"""

import gzip
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import pyarrow as pa
from pyarrow import fs

FILE_BYTES = 2**30
COMPRESSION_LEVEL = 4
MAX_OPEN_FILES = 64
SCAN_BYTES = 2**16
GZIP_WINDOW = 16 + zlib.MAX_WBITS
LOCATION = "struct<file: string, offset: long, length: long>"
ARROW_LOCATION = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)


class Location(NamedTuple):
    """The file name and byte range of a gzip member within a directory."""

    file: str
    offset: int
    length: int


class MemberWriter:
    """Appends gzip members to new files in a directory.

    Each task attempt writes to unique file names, and only the locations from the attempt that Spark commits are
    used. A failed or retried task therefore leaves at worst an orphaned file.
    """

    def __init__(self, folder_uri: str, suffix: str, preamble: bytes = b""):
        self._system, self._folder = _resolved(folder_uri)
        self._suffix, self._preamble = suffix, preamble
        self._name, self._stream = "", None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def append(self, content: bytes) -> Location:
        """Write one member and return its location. Each file starts with the preamble, if any, as its own member."""
        if self._stream is None or self._stream.tell() >= FILE_BYTES:
            self._close()
            self._system.create_dir(self._folder)
            self._name = f"{uuid.uuid4().hex}{self._suffix}"
            self._stream = self._system.open_output_stream(
                f"{self._folder}/{self._name}", None, buffer_size=2**20
            )
            if self._preamble:
                self._write(self._preamble)
        return self._write(content)

    def _write(self, content: bytes) -> Location:
        offset = self._stream.tell()
        return Location(
            self._name,
            offset,
            self._stream.write(gzip.compress(content, COMPRESSION_LEVEL, mtime=0)),
        )

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()


class MemberReader:
    """Reads gzip members from the files in a directory, with an LRU cache of open file handles."""

    def __init__(self, folder_uri: str):
        self._system, self._folder = _resolved(folder_uri)
        self._open: dict[str, pa.NativeFile] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for stream in self._open.values():
            stream.close()

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Fetch one member with a single range read, decompress it and verify its checksum."""
        self._open[file] = self._open.pop(file, None) or self._system.open_input_file(
            f"{self._folder}/{file}"
        )
        if len(self._open) > MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return gzip.decompress(self._open[file].read_at(length, offset))


def move_files(files: Iterable[str], source_uri: str, target_uri: str) -> None:
    """Move files to another directory on the same filesystem, skipping any already moved by an earlier attempt."""
    (filesystem, source_dir), (_, target_dir) = _resolved(source_uri), _resolved(
        target_uri
    )
    filesystem.create_dir(target_dir)
    for file in files:
        if not filesystem.get_file_info(f"{target_dir}/{file}").is_file:
            filesystem.move(f"{source_dir}/{file}", f"{target_dir}/{file}")


def scan_members(
    folder_uri: str, file: str, head_bytes: int
) -> Iterator[tuple[Location, bytes]]:
    """Yield each member's location and the first ``head_bytes`` of its content, without keeping the rest in memory.

    Raises ``ValueError`` if the file is corrupt or truncated.
    """
    filesystem, directory = _resolved(folder_uri)
    with filesystem.open_input_stream(
        f"{directory}/{file}", None, buffer_size=2**20
    ) as stream:
        start, bytes_read, pending = 0, 0, b""
        decompressor, head = zlib.decompressobj(GZIP_WINDOW), b""
        while chunk := pending or stream.read(SCAN_BYTES):
            bytes_read += 0 if pending else len(chunk)
            try:
                head += decompressor.decompress(chunk, SCAN_BYTES)[
                    : head_bytes - len(head)
                ]
            except zlib.error as error:
                raise ValueError(
                    f"{file} has a damaged member at byte {start}"
                ) from error
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if decompressor.eof:
                end = bytes_read - len(pending)
                yield Location(file, start, end - start), head
                start, decompressor, head = end, zlib.decompressobj(GZIP_WINDOW), b""
    if start < bytes_read:
        raise ValueError(f"{file} is cut off in the member at byte {start}")


def _resolved(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow filesystem and path, mapping Hadoop's ``s3a://`` scheme to Arrow's ``s3://``."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
