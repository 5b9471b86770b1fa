"""Tests for publishing and parsing messages. All payloads, including the malformed ones, are synthetic."""

import json
from pathlib import Path
from uuid import UUID

import pytest

from commentlens.plans import collector, enrichment
from commentlens.sources import streams
from commentlens.sources.catalog import QUARANTINE
from commentlens.sources.warehouse import Warehouse
from tests.support.awkward import MALFORMED_PAYLOADS
from tests.support.tables import at, message, sighting


def read_published_lines(output_dir: str) -> list[bytes]:
    files = Path(output_dir, collector.MESSAGE_FOLDER).glob("part-*")
    return [line for file in files for line in file.read_bytes().splitlines()]


def test_payload_must_be_a_single_complete_json_object(spark, tables, output_dir):
    valid = message(0)[2]
    malformed = [
        *(payload for payload in MALFORMED_PAYLOADS if payload != b"{}"),
        *(valid[:length] for length in range(1, len(valid))),
        *(
            valid + suffix
            for suffix in (b"x", b",", b"]}", b"," + valid, b'],"seal":1}')
        ),
        b"[" + valid + b"]",
        valid.replace(b"good", b"\\q"),
        valid.replace(b'"upvotes": 1', b'"upvotes": NaN'),
    ]
    rows = [
        (offset, at(), payload)
        for offset, payload in enumerate([b" \n" + valid + b"\r\n", *malformed])
    ]
    tables.add("comment_messages", rows)

    first, *others = sorted(
        enrichment.parse_comment_messages(
            spark, tables.path, output_dir=output_dir
        ).collect()
    )
    assert (first.status, first.body) == ("ok", "good")
    assert {row[1:] for row in others} == {("malformed", *[None] * 10)}
    quarantined = (
        Warehouse(spark, output_dir)
        .table(QUARANTINE)
        .read()
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.payload for row in quarantined] == malformed


def test_type_mismatch_nulls_only_the_affected_field(spark, tables):
    cases = [
        (
            {"upvotes": "3", "downvotes": -(2**31)},
            {"status": "ok", "upvotes": None, "downvotes": -(2**31)},
        ),
        (
            {"upvotes": 2**31, "downvotes": 10**40},
            {"status": "ok", "upvotes": None, "downvotes": None},
        ),
        (
            {"upvotes": 1.0, "downvotes": True, "over_18": 1},
            {"upvotes": None, "downvotes": None, "over_18": None},
        ),
        (
            {"upvotes": [1, {"a": 2}], "over_18": True},
            {"status": "ok", "upvotes": None, "over_18": True},
        ),
        (
            {"upvotes": "", "over_18": ""},
            {"status": "ok", "upvotes": None, "over_18": None},
        ),
        (
            {"id": 7, "author": False, "body": {"a": [1]}},
            {"id": "7", "author": "false", "body": '{"a":[1]}'},
        ),
        ({"ID": "x", "id": None, "subreddit": ""}, {"status": "no_id", "body": "good"}),
        ({"subreddit": "", "timestamp": 0}, {"status": "no_subreddit"}),
        ({"timestamp": "1731000000"}, {"status": "bad_time", "upvotes": 1}),
        ({"timestamp": 2**31}, {"status": "bad_time"}),
        ({"timestamp": 2**30}, {"status": "ok"}),
    ]
    tables.add(
        "comment_messages",
        [message(offset, **fields) for offset, (fields, _) in enumerate(cases)],
    )
    rows = sorted(enrichment.parse_comment_messages(spark, tables.path).collect())
    for row, (_, expected) in zip(rows, cases, strict=True):
        assert {column: row[column] for column in expected} == expected


def test_published_messages_round_trip_through_json(spark, tables, output_dir):
    bodies = ['a "quote"\nand\r\\ a break', "東京 🙂 \N{LINE SEPARATOR} \x00", "", None]
    tables.add(
        "fetched_comments",
        [sighting(i, body, author=None) for i, body in enumerate(bodies)],
    )
    tables.add("fetched_comments", [sighting(9, subreddit=None)])

    rows = sorted(
        collector.publish_comments(spark, tables.path, output_dir=output_dir).collect()
    )
    assert [row.body for row in rows] == bodies
    for row in rows:
        expected = {
            name.replace("created_utc", "timestamp"): row[name]
            for name in row.__fields__[2:]
        }
        assert json.loads(row.message) == expected and len(expected) == 9
    assert sorted(read_published_lines(output_dir)) == sorted(
        row.message.encode() for row in rows
    )
    assert [
        row.fetch_id
        for row in Warehouse(spark, output_dir).report("unsendable").collect()
    ] == [9]


def test_backfill_limit_applies_per_run_and_subreddit(spark, tables):
    names = ["Ostrevia", "OSTREVIA"]
    large_backfill = [
        sighting(i, time=i // 4, feed="backfill", subreddit=names[i % 2])
        for i in range(40)
    ]
    others = [
        sighting(50, feed="backfill", subreddit="Velmira"),
        sighting(51, feed="backfill", run_started_at=at(days=1)),
        sighting(52, run_started_at=at()),
        sighting(53, run_started_at=at(-0.5)),
    ]
    tables.add("fetched_comments", large_backfill + others)
    published = collector.publish_comments(spark, tables.path, backfill_limit=6)
    assert sorted(row.fetch_id for row in published.collect()) == [
        *range(34, 40),
        50,
        51,
        53,
    ]
    latest = collector.backfill_newest_comments(spark, tables.path, limit=5).filter(
        "subreddit = 'ostrevia'"
    )
    assert [row.id for row in sorted(latest.collect())] == [
        "c36",
        "c37",
        "c38",
        "c39",
        "c32",
    ]


def test_recovered_messages_pass_validation_on_replay(spark, tables, output_dir):
    link = "/r/Velmira/comments/t1/title/c77/"
    fixable = [
        {"id": None, "permalink": link},
        {"subreddit": "", "permalink": link},
        {"timestamp": 1731196800000},
    ]
    tables.add(
        "comment_messages",
        [
            message(offset, **fields)
            for offset, fields in enumerate([*fixable, {"id": ""}])
        ],
    )
    recovered = sorted(
        collector.recover_rejected_messages(
            spark, tables.path, output_dir=output_dir
        ).collect()
    )
    assert [row.status for row in recovered] == ["ok", "ok", "ok", "no_id"]

    tables.add(
        "comment_messages",
        [
            (10 + n, at(), line)
            for n, line in enumerate(read_published_lines(output_dir))
        ],
    )
    replayed = (
        enrichment.parse_comment_messages(spark, tables.path)
        .filter("status = 'ok'")
        .select("id", "subreddit")
    )
    assert sorted(replayed.collect()) == [
        ("c1", "Velmira"),
        ("c2", "Ostrevia"),
        ("c77", "Ostrevia"),
    ]


def test_each_fetched_record_gets_a_unique_uuid(spark, medium):
    uuids = [
        row.uuid for row in enrichment.assign_comment_uuids(spark, medium).collect()
    ]
    assert len(set(uuids)) == len(uuids) and all(
        str(UUID(value)) == value for value in uuids
    )


def test_kafka_records_get_unique_order_preserving_offsets(spark):
    records = [
        (partition, offset, at(), b"{}")
        for offset in (0, 1, 2**40)
        for partition in (0, 1, 9)
    ]
    df = spark.createDataFrame(
        records, "partition int, offset bigint, timestamp timestamp, value binary"
    )
    offsets = [row.msg_offset for row in streams.from_kafka_records(df).collect()]
    assert offsets == sorted(set(offsets))


def test_kafka_url_is_parsed_into_bootstrap_servers_and_topic():
    options = streams.build_kafka_options(
        "kafka://one.invalid:9092,two.invalid:9092/comments"
    )
    assert options["kafka.bootstrap.servers"] == "one.invalid:9092,two.invalid:9092"
    assert options["subscribe"] == "comments"
    with pytest.raises(ValueError, match="HOST:PORT/TOPIC"):
        streams.build_kafka_options("kafka://one.invalid:9092")
