"""Tests for the streaming phrase ranking: shuffles and handling of duplicate and incomplete rows."""

import re

from commentlens.sources.catalog import PHRASE_GAINS, TRENDING_PHRASES
from commentlens.sources.table import Table
from commentlens.streaming.views import stream_trending_phrases
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, stored


def test_new_dates_need_no_join_and_phrase_shuffle_excludes_id(
    spark, tables, monkeypatch, capsys
):
    original_upsert, plans = Table.upsert, {}

    def explain_and_upsert(table, df):
        df.explain()
        plans[table.spec] = capsys.readouterr().out
        return original_upsert(table, df)

    monkeypatch.setattr(Table, "upsert", explain_and_upsert)
    tables.add("stored_comments", [stored(1, "bus,tram"), stored(2, "bus")])
    assert collect_sorted_rows(
        stream_trending_phrases(spark, tables.path), "phrase", "comment_count"
    ) == [("bus", 2), ("tram", 1)]
    assert "Join" not in plans[PHRASE_GAINS] + plans[TRENDING_PHRASES]
    [phrase_exchange] = re.findall("Exchange .*phrase#.*", plans[PHRASE_GAINS])
    assert not re.search(r"\bid#", phrase_exchange)


def test_batch_handles_existing_dates_new_dates_duplicates_and_nulls(
    spark, tables, output_dir
):
    edited = [
        stored(1, "bus, Bus"),
        stored(1, "bus, Bus"),
        stored(2, "bus,tram", id="c1"),
    ]
    without_phrases = [stored(3, None, api_timestamp=at(days=1)), stored(4, " ,")]
    without_group_key = [
        stored(5, "bus", country=None),
        stored(6, "bus", api_timestamp=None),
    ]
    without_id = [stored(7, "tram", id=None), stored(8, "tram,rain", id=None)]
    updates = [
        stored(9, "rain,bus", id="c1"),
        stored(10, "tram", id=None),
        stored(11, id="c3", api_timestamp=at(days=1)),
    ]
    for batch in (
        [*edited, *without_phrases, *without_group_key, *without_id],
        [],
        [*updates, *without_group_key],
    ):
        tables.add("stored_comments", batch)
        ranking_df = stream_trending_phrases(spark, tables.path, output_dir=output_dir)
    assert collect_sorted_rows(ranking_df) == [
        ("Ostrevia", at().date(), 1, "tram", 3),
        ("Ostrevia", at().date(), 2, "rain", 2),
        ("Ostrevia", at().date(), 3, "bus", 1),
        ("Ostrevia", at(days=1).date(), 1, "bus", 1),
    ]
