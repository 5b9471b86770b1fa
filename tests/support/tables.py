"""Builders for small input tables. All names, texts and word lists are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from commentlens.sources.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Midnight on a Sunday, which is also a multiple of 128 in epoch seconds.
BASE_TIME = datetime(2024, 11, 10, tzinfo=UTC)

WORD_LISTS = {
    "lexicon": [
        ("good", "valence", 2.0),
        ("bad", "valence", -2.0),
        ("fine", "valence", 0.1),
        ("blasé", "valence", -0.6),
        ("first-rate", "valence", 3.0),
        ("unweighted", "valence", None),
        ("very", "booster", 0.293),
        ("hardly", "booster", -0.293),
        ("not", "negator", None),
        ("never", "negator", None),
        ("without", "negator", None),
        ("isn't", "negator", None),
    ],
    "stop_words": [
        (word,) for word in "a and but in is it not of s t the very".split()
    ],
    "subreddit_countries": [
        ("ostrevia", "Ostrevia"),
        ("askostrevia", "Ostrevia"),
        ("velmira", "São Velmira"),
    ],
    "country_codes": [("Ostrevia", "OS")],
}
DICTIONARY = {
    "Transit": ["bus", "night bus", "Tram", " train\n", "ticket"],
    "Football": ["derby", "ticket", ""],
}


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(days=days, seconds=seconds)


class TableFolder:
    """A test data directory seeded with the word lists. All other input tables start empty."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)
        self._files_written = 0
        for table_name in INPUT_SCHEMAS:
            self.add(table_name, WORD_LISTS.get(table_name, []))

    def add(self, table_name: str, rows: list) -> None:
        """Append tuples or dicts to a table as one Parquet file. Streams read files in the order they were added."""
        fields = [field.split() for field in INPUT_SCHEMAS[table_name].split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        self._files_written += 1
        file_path = (
            self.root
            / f"{table_name}.parquet"
            / f"part-{self._files_written:04}.parquet"
        )
        file_path.parent.mkdir(parents=True, exist_ok=True)
        staging_path = file_path.with_name(f"_{file_path.name}")
        pq.write_table(pa.Table.from_pylist(records, schema), staging_path)
        os.utime(staging_path, (0, at(self._files_written).timestamp()))
        staging_path.rename(file_path)

    def add_dictionary(
        self,
        content: dict | str | None = DICTIONARY,
        file_id: int = 1,
        saved_at: datetime = BASE_TIME,
    ):
        """Append a topic dictionary version to ``topic_files``."""
        text = json.dumps(content, indent=1) if isinstance(content, dict) else content
        self.add(
            "topic_files",
            [(file_id, saved_at, text, " Transit,,other \r\nsecond line")],
        )


def message(
    offset: int,
    body: str | None = "good",
    time: float = 0,
    received: float | None = None,
    **overrides,
) -> tuple:
    """Build a ``comment_messages`` row, with event and arrival times given in seconds after ``BASE_TIME``."""
    comment = {
        "id": f"c{offset}",
        "author": "ann",
        "body": body,
        "subreddit": "Ostrevia",
        "upvotes": 1,
    }
    payload = json.dumps(
        comment | {"timestamp": at(time).timestamp()} | overrides
    ).encode()
    return offset, at(time if received is None else received), payload


def sighting(
    fetch_id: int, body: str | None = "good", time: float = 0, **overrides
) -> dict:
    """Build a ``fetched_comments`` row for the live feed, created ``time`` seconds after ``BASE_TIME``."""
    return {
        "fetch_id": fetch_id,
        "id": f"c{fetch_id}",
        "author": "ann",
        "body": body,
        "subreddit": "Ostrevia",
        "created_utc": at(time).timestamp(),
        "feed": "live",
        "run_started_at": at(days=-1),
        "fetched_at": at(time),
    } | overrides


def stored(
    number: int, keywords: str | None = "bus", score: float | None = 0.5, **overrides
) -> dict:
    """Build a ``stored_comments`` row."""
    return {
        "uuid": f"u{number:06}",
        "id": f"c{number}",
        "author": "ann",
        "body": keywords,
        "subreddit": "Ostrevia",
        "api_timestamp": at(),
        "ingest_timestamp": at(),
        "sentiment_score": score,
        "keywords": keywords,
        "country": "Ostrevia",
    } | overrides
