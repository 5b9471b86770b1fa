"""Line-level deduplication across documents, for boilerplate such as menus, licences and quoted passages.

Only line hashes and positions are shuffled to find duplicates; the text is shuffled once, to join with the positions
to drop. To handle skew, very common lines are pre-aggregated before the shuffle and the join is salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.text import trim_whitespace
from commentlens.llm.columns import (
    ascii_lower,
    document_version,
    let,
    null_to_empty,
    pack_rows,
    index_range,
    unpack_rows,
)
from commentlens.operators.joins import join_salted
from commentlens.scratch import materialize


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A to Z. A line of at
    least ``min_length`` code points that occurs in at least ``min_documents`` distinct documents is kept only in the
    one with the smallest ``doc_id``, which retains all its occurrences.

    Null or empty text counts as one empty line and is unchanged; text whose lines are all dropped becomes empty. Rows
    with the same id count as one document. Rows with a null id are excluded from the counts and keep their lines.
    Each input row produces one output row, regardless of duplication or length. Other columns are preserved unless
    an output column has the same name.
    """
    occurrences = materialize(
        _hash_lines(docs.filter(F.isnotnull("doc_id")), min_length), "line-hashes"
    )
    line_stats = occurrences.groupBy("line").agg(
        F.count_distinct("version.doc_id").alias("documents"),
        F.min("version.doc_id").alias("keeper"),
    )
    repeated_lines = line_stats.filter(F.col("documents") >= min_documents).select(
        "line", "keeper"
    )
    duplicates = join_salted(
        occurrences, repeated_lines, "line", spread_by="version"
    ).filter("version.doc_id <> keeper")
    drop_positions = duplicates.groupBy("version").agg(
        F.collect_set("position").alias("dropped")
    )

    text = F.col("row.text")
    dropped = F.col("dropped")
    return unpack_rows(
        pack_rows(docs, version=document_version()).join(
            drop_positions, "version", "left"
        ),
        text=F.when(dropped.isNull(), text).otherwise(
            let(_split_lines(text), lambda lines: _join_remaining_lines(lines, dropped))
        ),
        n_lines=F.size(_split_lines(text)).cast("long"),
        n_dropped=F.coalesce(F.array_size(dropped), F.lit(0)).cast("long"),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each line of at least ``min_length`` to 128 bits; 64 bits would collide at a few billion lines."""
    versions = docs.select(document_version().alias("version"), "text")
    lines = versions.select(
        "version", F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
    )
    eligible_lines = lines.withColumn("line", trim_whitespace("line")).filter(
        F.length("line") >= min_length
    )
    return eligible_lines.withColumn("line", F.unhex(F.md5(ascii_lower(F.col("line")))))


def _split_lines(text: Column) -> Column:
    return F.split(null_to_empty(text), "\n")


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    remaining_positions = F.array_except(index_range(F.size(lines)), dropped_positions)
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )
