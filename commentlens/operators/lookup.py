"""Enrich rows from a word lookup table, such as a lexicon or a topic dictionary."""

import json
import zlib
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from commentlens.functions.batches import TextFunction, group_items_by_row
from commentlens.operators.frames import with_column_once
from commentlens.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast, join_skewed
from commentlens.scratch import new_scratch_path
from commentlens.sources.files import Files

MAX_LITERAL_ENTRIES = 1_000
MAX_INLINE_ENTRIES = 100_000
SHORT_ENTRY_BYTES = MAX_BROADCAST_BYTES // MAX_INLINE_ENTRIES
ENTRIES_PER_MAP = 4


class WordList:
    """A lookup table of any size, keyed by the unique words or phrases in its first column.

    A table within the broadcast limit is embedded in the query to avoid shuffling the text: as a Spark expression
    if it is small, otherwise as an Arrow table. Larger tables are joined to the input. Streaming queries cannot
    regroup the joined rows, so each task instead reads the entries it needs from a Parquet copy.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self._key = table.columns[0]
        self._entries = _collect_if_small(table)

    def find(self, rows: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of the entries matching ``words``, preserving order and duplicates."""
        if self._entries is None and not rows.isStreaming:
            return self._join(rows, words, output_col)
        if self._entries is not None and len(self._entries) <= MAX_LITERAL_ENTRIES:
            entries = F.transform(
                self._listed("_words"), lambda word: self._entry(word)
            )
            return with_column_once(
                rows.withColumn("_words", words), output_col, entries
            ).drop("_words")

        load_entries = self._source(lambda word_lists: word_lists)

        def look_up(word_lists: pa.Array) -> pa.Array:
            table = load_entries(word_lists)
            entry_indices = pc.index_in(word_lists.flatten(), table.column(0))
            matches = [
                column.take(entry_indices.drop_null()).combine_chunks()
                for column in table.columns
            ]
            row_indices = (
                pc.list_parent_indices(word_lists)
                .filter(entry_indices.is_valid())
                .to_numpy()
            )
            return group_items_by_row(
                row_indices,
                pa.StructArray.from_arrays(matches, table.column_names),
                len(word_lists),
            )

        result = F.arrow_udf(look_up, ArrayType(self._table.schema.toNullable()))(
            "_words"
        )
        return (
            with_column_once(rows, "_words", words)
            .withColumn(output_col, result)
            .drop("_words")
        )

    def apply(
        self, rows: DataFrame, function: TextFunction, text: str, output_col: str
    ) -> DataFrame:
        """Set ``output_col`` to ``function`` applied to the ``text`` column and this table. Null text is treated as empty."""
        texts = F.make_valid_utf8(F.coalesce(text, F.lit("")))

        def apply_with_loaded_entries(batch: pa.Array) -> pa.Array:
            return function(batch, load_entries(batch))

        def extract_words(batch: pa.Array) -> pa.Array:
            return function.words(batch)

        def apply_with_joined_entries(batch: pa.Array, matches: pa.Array) -> pa.Array:
            return function(batch, pa.Table.from_struct_array(matches.flatten()))

        if self._entries is not None or rows.isStreaming:
            load_entries = self._source(extract_words)
            return rows.withColumn(
                output_col,
                F.arrow_udf(apply_with_loaded_entries, function.result_type)(texts),
            )
        joined = self._join(
            rows,
            F.array_distinct(F.arrow_udf(extract_words, "array<string>")(texts)),
            "_found",
        )
        result = F.arrow_udf(apply_with_joined_entries, function.result_type)(
            texts, "_found"
        )
        return joined.withColumn(output_col, result).drop("_found")

    def _source(
        self, extract_words: Callable[[pa.Array], pa.ListArray]
    ) -> Callable[[pa.Array], pa.Table]:
        """Build an executor-side loader that returns at least the entries matching a batch's words."""
        entries = self._entries
        key = self._key
        spark = self._table.sparkSession
        if entries is not None:
            return lambda _: entries
        scratch_path = new_scratch_path(spark, "word-list")
        self._table.write.parquet(scratch_path)
        uri = Files(spark).uri(scratch_path)
        return lambda batch: ds.dataset(uri).to_table(
            filter=pc.field(key).isin(extract_words(batch).flatten().unique())
        )

    def _listed(self, words_col: str) -> Column:
        """Filter ``words_col`` to known keys. Spark evaluates ``IN`` with a hash set; hex-encoding the keys avoids escaping."""
        keys = ", ".join(
            f"CAST(X'{key.encode().hex()}' AS string)"
            for key in self._entries[self._key].to_pylist()
        )
        return F.expr(f"filter({words_col}, _word -> _word IN ({keys or 'NULL'}))")

    def _entry(self, word: Column) -> Column:
        """Look up ``word``. Spark map lookups are linear scans, so entries are bucketed into small maps by CRC32."""
        buckets = [{} for _ in range(len(self._entries) // ENTRIES_PER_MAP + 1)]
        for entry in self._entries.to_pylist():
            buckets[zlib.crc32(entry[self._key].encode()) % len(buckets)][
                entry[self._key]
            ] = entry
        buckets_literal = F.from_json(
            F.lit(json.dumps(buckets)),
            ArrayType(MapType(StringType(), self._table.schema)),
        )
        return F.get(
            buckets_literal, (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
        )[word]

    def _join(self, rows: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Look up entries with a join, deduplicating word arrays first so that repeated texts do not skew a group."""
        hashed = rows.withColumn("_words", words).withColumn(
            "_digest", F.sha2(F.to_json("_words"), 256)
        )
        deduplicated = hashed.select("_digest", "_words").distinct()
        exploded = deduplicated.select(
            "_digest", F.posexplode("_words").alias("_at", self._key)
        )
        entries = self._table.select(self._key, F.struct("*").alias("_entry"))
        ordered_entries = F.sort_array(F.collect_list(F.struct("_at", "_entry")))[
            "_entry"
        ]
        matches = (
            join_skewed(exploded, entries, self._key)
            .groupBy("_digest")
            .agg(ordered_entries.alias(output_col))
        )
        return hashed.join(matches, "_digest", "left").select(
            *rows.columns, F.coalesce(output_col, F.array()).alias(output_col)
        )


def _collect_if_small(table: DataFrame) -> pa.Table | None:
    """Collect the table as Arrow, or return None if it is too large. Skip the size scan if entries are few and short."""
    entry = F.struct(*table.columns)
    entry_if_short = F.when(
        F.octet_length(F.to_json(entry)) <= SHORT_ENTRY_BYTES, entry
    )
    entries = (
        table.select(entry_if_short)
        .limit(MAX_INLINE_ENTRIES + 1)
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    if len(entries) > MAX_INLINE_ENTRIES or entries.null_count:
        return table.toArrow() if fits_broadcast(table) else None
    return pa.Table.from_struct_array(entries)
