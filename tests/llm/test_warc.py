"""Tests for WARC files and their capture index. All pages and URLs are synthetic."""

import gzip
import re
import shutil
from hashlib import sha1
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from commentlens.llm import capture_index, members, warc
from tests.llm.support import sort_rows, generate_text, with_conflicting_columns

LARGE, SMALL = "é" * 500, "x" * 999
HOSTS = ["a.test", "blog.a.test", "ab.test", "b.example"]
PAGES = [
    *(
        (page_id, f"https://{HOSTS[page_id % 4]}/{page_id}", generate_text(page_id, 20))
        for page_id in range(100, 400)
    ),
    *((page_id, "https://hot.test/", str(page_id)) for page_id in range(400, 500)),
    (1, "https://copies.test/1", LARGE),
    (1, "https://copies.test/1", LARGE),
    (3, None, LARGE),
    (3, None, LARGE),
    (None, "https://copies.test/none", LARGE),
    (4, "https://copies.test/4", SMALL),
    (5, "https://copies.test/5", SMALL),
    (0, "", None),
    (-7, "no scheme\r\nWARC-Type: forged ☃", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "https://long.test/" + "p" * 5000, generate_text(8, 300_000)),
    (9, "https://long.test/" + "p" * 5001, ""),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_conflicting_columns(
        spark.createDataFrame(PAGES, "page_id long, url string, html string")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(capture_index, "LINES_PER_BLOCK", 7)
        patch.setattr(members, "FILE_BYTES", 30_000)
        warc.write_archive(
            pages_df.selectExpr("*", "1 AS digest", "2 AS payload"), str(archive_dir)
        )
    return archive_dir


def read_by_urls(spark, archive, urls):
    return warc.read_urls(
        spark.createDataFrame([(url,) for url in urls], "url string"), str(archive)
    ).collect()


def test_round_trip_preserves_all_pages_and_payloads(spark, archive):
    expected = [
        (
            page_id,
            url,
            *(("revisit", 3) if page_id == 1 else ("response", None)),
            (html or "").encode(),
        )
        for page_id, url, html in PAGES
    ]
    assert sort_rows(
        read_by_urls(spark, archive, [url for _, url, _ in PAGES])
    ) == sort_rows(expected)


def test_url_and_domain_lookups_return_only_matching_records(spark, archive):
    urls = [
        "HTTP://ann@A.Test.:80/100#top",
        "https://a.test/10",
        "https://hot.test",
        "https://zz/",
        PAGES[-1][1],
    ]
    assert sorted(row.page_id for row in read_by_urls(spark, archive, urls)) == [
        9,
        100,
        *range(400, 500),
    ]
    domains_df = spark.createDataFrame(
        [("A.test",), ("blog.a.test",), ("absent.test",)], "domain string"
    )
    rows = warc.read_domains(domains_df, str(archive)).collect()
    assert sorted(row.page_id for row in rows) == [
        page_id for page_id in range(100, 400) if page_id % 4 < 2
    ]


def test_writes_standard_warc_and_deduplicates_large_payloads(archive):
    record_types = []
    files = list(archive.glob("records/*.warc.gz"))
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().strip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                payload = stream.read(int(headers["Content-Length"])).partition(
                    b"\r\n\r\n"
                )[2]
                assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
                assert re.fullmatch(r"<urn:uuid:.{36}>", headers["WARC-Record-ID"])
                record_types.append(headers["WARC-Type"])
                if record_types[-1] == "response":
                    assert (
                        headers["WARC-Payload-Digest"]
                        == f"sha1:{sha1(payload).hexdigest()}"
                    )
                else:
                    assert not payload
    assert record_types.count("warcinfo") == len(files) > 1
    assert (record_types.count("revisit"), record_types.count("response")) == (
        2,
        len(PAGES) - 2,
    )


def test_index_directory_points_to_sorted_blocks_within_size_limit(archive):
    lines = []
    with members.MemberReader(archive.joinpath("index/blocks").as_uri()) as reader:
        for entry in (
            pq.read_table(archive / "index/directory").sort_by("rank").to_pylist()
        ):
            block = reader.read(**entry["location"]).splitlines()
            assert len(block) <= 7 and block[0].startswith(
                f"{entry['first_key']} ".encode()
            )
            lines += block
    assert lines == sorted(lines) and len(lines) == len(PAGES)
    assert any(line.startswith(b"test,a,blog)/101 ") for line in lines)


def build_legacy_warc_record(
    record_type: str, url: str, digest: str, payload: bytes = b""
) -> bytes:
    """Build a WARC/1.0 record with non-canonical header casing as a gzip member."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    headers = f"warc-type: {record_type}\r\nWARC-TARGET-URI:<{url}>\r\nWARC-Payload-Digest: sha1:{digest}"
    return gzip.compress(
        f"WARC/1.0\r\n{headers}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def write_crawl_files(archive_dir: Path, *file_contents: bytes) -> str:
    archive_dir.joinpath("records").mkdir()
    for i, content in enumerate(file_contents):
        archive_dir.joinpath("records", f"crawl {i}.warc.gz").write_bytes(content)
    return str(archive_dir)


def test_rebuilt_index_returns_same_records(spark, archive, tmp_path):
    shutil.copytree(archive / "records", tmp_path / "records")
    warc.index_archive(spark, str(tmp_path))
    urls = [url for _, url, _ in PAGES if url and url.startswith("https")]
    assert sort_rows(read_by_urls(spark, tmp_path, urls)) == sort_rows(
        read_by_urls(spark, archive, urls)
    )


def test_revisit_payload_resolves_across_files_or_is_null(spark, tmp_path):
    urls = [f"http://a.test/{i}" for i in range(3)]
    payload = b"x" * 1_000_000
    originals = build_legacy_warc_record(
        "request", urls[0], "A"
    ) + build_legacy_warc_record("response", urls[0], "A", payload)
    revisits = build_legacy_warc_record(
        "revisit", urls[1], "A"
    ) + build_legacy_warc_record("revisit", urls[2], "B")
    warc.index_archive(spark, write_crawl_files(tmp_path, originals, revisits, b""))
    assert sort_rows(read_by_urls(spark, tmp_path, urls)) == [
        (None, urls[0], "response", None, payload),
        (None, urls[1], "revisit", None, payload),
        (None, urls[2], "revisit", None, None),
    ]


def test_empty_crawl_returns_no_records(spark, tmp_path):
    warc.index_archive(spark, write_crawl_files(tmp_path))
    assert read_by_urls(spark, tmp_path, ["http://a.test/"]) == []


@pytest.mark.parametrize(
    ("ending", "fault"), [(b"", "is cut off"), (bytes(8), "has a damaged member")]
)
def test_corrupt_file_raises_with_filename_and_leaves_no_index(
    spark, tmp_path, ending, fault
):
    # The second member's checksum is deliberately missing or wrong.
    member = build_legacy_warc_record("response", "http://a.test/", "A", b"text")
    with pytest.raises(
        PySparkException, match=f"crawl 0.warc.gz {fault}.* at byte {len(member)}"
    ):
        warc.index_archive(
            spark, write_crawl_files(tmp_path, member + member[:-8] + ending)
        )
    assert not tmp_path.joinpath("index").exists()


@pytest.mark.parametrize("scan_bytes", [1, 20, 64, 2**16])
def test_scan_finds_members_across_read_boundaries(tmp_path, monkeypatch, scan_bytes):
    monkeypatch.setattr(members, "SCAN_BYTES", scan_bytes)
    contents = [b"", b"x" * 5000, generate_text(0, 500).encode(), b"", b"y" * 64]
    with members.MemberWriter(tmp_path.as_uri(), ".gz") as writer:
        expected = [(writer.append(content), content[:100]) for content in contents]
    assert (
        list(members.scan_members(tmp_path.as_uri(), expected[0][0].file, 100))
        == expected
    )
