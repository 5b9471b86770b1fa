"""Write web pages to WARC 1.1 files with payload deduplication, and read them by URL through a capture index.

An archive is a folder containing ``records`` (WARC files with one gzip member per record) and ``index``. Revisits are
identified by payload digest, so the pages themselves are shuffled only once, by id, regardless of how many share a
payload. Existing crawler output can be turned into an archive by indexing it in place.

Tasks write to the ``_attempts`` staging folder, and only files from tasks that Spark has committed are moved to
``records``. Any WARC reader therefore sees each page exactly once, even after task failures or retries.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from commentlens.llm.capture_index import (
    domain_prefixes,
    search_index,
    url_prefixes,
    write_index,
)
from commentlens.llm.columns import null_to_empty
from commentlens.llm.members import (
    ARROW_LOCATION,
    LOCATION,
    MemberReader,
    MemberWriter,
    move_files,
    scan_members,
)
from commentlens.operators.joins import join_salted
from commentlens.scratch import materialize
from commentlens.session import get_shuffle_partitions
from commentlens.sources.files import Files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
CAPTURE_SCHEMA = f"url string, record {LOCATION}, original {LOCATION}"
# Files are split into chunks of this size so that adjacent records are read by the same task.
CHUNK_BYTES = 2**20
BATCH_BYTES = 8 * 2**20
MAX_HEADER_BYTES = 8 * 2**20
CAPTURES_PER_BATCH = 10_000

RECORD_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "refers_to": "int64",
        "payload": "binary",
    }
)
RECORD_LOCATION_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "digest": pa.string(),
        "is_revisit": pa.bool_(),
        "record": ARROW_LOCATION,
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive, and index it.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id is written as a response and the others as revisits of it. Rows
    with a null id, and all rows tied for the largest id, are responses. Duplicate rows each get a record, payloads
    are never truncated, other columns are ignored, and empty input produces an empty archive. The index is written
    last, so a searchable archive is always complete. Raises ``FileExistsError`` if the folder already has records.
    """
    files = Files(pages.sparkSession)
    if files.exists(f"{folder}/records"):
        raise FileExistsError(f"{folder} already holds an archive")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    records = payloads.join(
        _find_revisits(payloads, min_revisit_bytes), ["page_id", "digest"], "left"
    )

    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    attempts_uri = files.uri(f"{folder}/_attempts")
    write_partition = partial(_write_records, folder_uri=attempts_uri, date=date)
    locations = materialize(
        records.mapInArrow(write_partition, from_arrow_schema(RECORD_LOCATION_SCHEMA)),
        "placed-records",
    )
    _publish(locations, attempts_uri, files.uri(f"{folder}/records"))
    _index_records(locations, folder)


def index_archive(spark: SparkSession, folder: str) -> None:
    """Index the files ``records/*.warc.gz`` that another program has written, with a gzip member per record.

    Each file is streamed once, by a task of its own. Responses and revisits are indexed, and all other records left
    out. A revisit gets the payload of a response with its digest, from any file, or null if there is none. A file that
    is damaged or cut off is an error that names it.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(f"{folder}/records")
    )
    files = listing.select(
        F.substring_index("path", "/", -1).alias("file")
    ).repartition(max(listing.count(), 1))
    scan_partition = partial(
        _scan_records, folder_uri=Files(spark).uri(f"{folder}/records")
    )
    _index_records(
        materialize(
            files.mapInArrow(scan_partition, from_arrow_schema(RECORD_LOCATION_SCHEMA)),
            "placed-records",
        ),
        folder,
    )


def read_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Read each record whose URL key matches an input ``url``, once. A null URL matches pages without a URL.

    Each row has ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``, even for revisits.
    """
    return _read_captures(
        search_index(urls, url_prefixes("url"), f"{folder}/index", CAPTURE_SCHEMA),
        folder,
    )


def read_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Read each record from an input ``domain`` or its subdomains, once, with the same schema as ``read_urls``."""
    captures = search_index(
        domains, domain_prefixes("domain"), f"{folder}/index", CAPTURE_SCHEMA
    )
    return _read_captures(captures.distinct(), folder)


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id`` and ``digest`` of each revisit, with the id and URL of its original page."""
    eligible = payloads.where(
        F.isnotnull("page_id") & (F.length("payload") >= min_bytes)
    )
    digests = materialize(eligible.drop("payload"), "payload-digests")
    per_digest = digests.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("page"), F.count("*").alias("pages")
    )
    originals = per_digest.where("pages > 1").selectExpr(
        "digest", "page.page_id AS refers_to", "page.url AS original_url"
    )
    duplicates = join_salted(
        digests.drop("url"), originals, "digest", spread_by="page_id"
    )
    return duplicates.where("page_id <> refers_to").distinct()


def _publish(locations: DataFrame, attempts_uri: str, records_uri: str) -> None:
    """Move committed files to ``records_uri`` in parallel, since a move on an object store requires a copy."""

    def move_partition_files(rows: Iterator[Row]) -> None:
        move_files((row.file for row in rows), attempts_uri, records_uri)

    num_partitions = locations.sparkSession.sparkContext.defaultParallelism
    locations.select("record.file").distinct().repartition(
        num_partitions, "file"
    ).foreachPartition(move_partition_files)


def _index_records(locations: DataFrame, folder: str) -> None:
    """Write the capture index. Revisits include their response's location, so one lookup finds the payload."""
    responses = locations.where("NOT is_revisit")
    revisits = locations.where("is_revisit")
    originals = responses.groupBy("digest").agg(F.min("record").alias("original"))
    resolved = join_salted(
        revisits, originals, "digest", spread_by="record", how="left"
    )
    captures = responses.unionByName(resolved, allowMissingColumns=True).select(
        "url", "record", "original"
    )
    write_index(materialize(captures, "captures"), f"{folder}/index")


def _read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read the WARC records that the captures point to.

    The partition count is explicit because Spark would size partitions by the small index rows, not by the records.
    """
    spark = captures.sparkSession
    chunk_id = F.floor(F.col("record.offset") / CHUNK_BYTES)
    sorted_captures = captures.repartition(
        get_shuffle_partitions(spark), "record.file", chunk_id
    ).sortWithinPartitions("record")
    read_partition = partial(
        _read_records, folder_uri=Files(spark).uri(f"{folder}/records")
    )
    return sorted_captures.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _write_records(
    batches: Iterator[pa.RecordBatch], folder_uri: str, date: str
) -> Iterator[pa.RecordBatch]:
    description = b"software: commentlens\r\nformat: WARC File Format 1.1\r\n"
    preamble = _record(
        "warcinfo", date, {"Content-Type": "application/warc-fields"}, description
    )
    with MemberWriter(folder_uri, ".warc.gz", preamble) as writer:
        for batch in batches:
            locations = [
                writer.append(_build_page_record(page, date))
                for page in batch.to_pylist()
            ]
            metadata = batch.select(["url", "digest"]).append_column(
                "is_revisit", batch["refers_to"].is_valid()
            )
            yield metadata.append_column("record", pa.array(locations, ARROW_LOCATION))


def _scan_records(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        for rows in batched(
            _iter_record_locations(folder_uri, file), CAPTURES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(rows, RECORD_LOCATION_SCHEMA)


def _iter_record_locations(folder_uri: str, file: str) -> Iterator[dict]:
    """Yield a location row per response or revisit, stripping the angle brackets that WARC 1.0 puts around URLs."""
    for location, head in scan_members(folder_uri, file, MAX_HEADER_BYTES):
        fields = _parse_header_fields(head)
        if (record_type := fields.get("warc-type")) in ("response", "revisit"):
            url = fields.get("warc-target-uri", "").strip("<>")
            digest = fields.get("warc-payload-digest")
            yield {
                "url": url,
                "digest": digest,
                "is_revisit": record_type == "revisit",
                "record": location,
            }


def _build_page_record(page: dict, date: str) -> bytes:
    """Serialise a page as a response or revisit record. A revisit keeps the HTTP header but omits the payload."""
    http_header = HTTP_HEADER % len(page["payload"])
    fields = {
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is None:
        return _record("response", date, fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To-Target-URI": _target(page["original_url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": page["refers_to"],
    }
    return _record("revisit", date, fields | revisit_fields, http_header)


def _record(record_type: str, date: str, fields: dict, block: bytes) -> bytes:
    required_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    all_fields = required_fields | fields | {"Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def _target(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters so that a URL cannot break the header."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _read_records(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with MemberReader(folder_uri) as reader:
        for capture in (capture for batch in batches for capture in batch.to_pylist()):
            content = reader.read(**capture["record"])
            fields, payload = _parse_record(content)
            if fields["warc-type"] == "revisit":
                payload = (
                    _parse_record(reader.read(**capture["original"]))[1]
                    if capture["original"]
                    else None
                )
            ids = {
                "page_id": fields.get("warc-page-id"),
                "refers_to": fields.get("warc-refers-to-page-id"),
            }
            row = {
                "url": capture["url"],
                "record_type": fields["warc-type"],
                "payload": payload,
            }
            rows.append(
                row | {name: int(value) for name, value in ids.items() if value}
            )
            if (
                buffered_bytes := buffered_bytes
                + max(len(content), len(payload or b""))
            ) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and the payload that follows the HTTP header."""
    fields = _parse_header_fields(record)
    body = record.partition(b"\r\n\r\n")[2]
    return fields, body[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]


def _parse_header_fields(record: bytes) -> dict[str, str]:
    """Parse the WARC header into a dict keyed by lower-case field name."""
    header = record[: record.find(b"\r\n\r\n")].decode(errors="replace")
    return {
        name.lower(): value.strip()
        for name, value in re.findall(r"\r\n([\w-]+):([^\r]*)", header)
    }
