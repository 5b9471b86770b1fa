"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The *fingerprint* of a window of words is the minimum hash of its k-grams. Identical windows have identical
fingerprints, so there are no false negatives. Adjacent windows usually share a fingerprint, so each document stores
only one per *run* of windows. These are joined with the benchmark fingerprints. Each match is then expanded to the
windows in its run and verified word for word, so hash collisions can't cause false positives.

Everything is implemented with Spark expressions. Runs first pass through a fixed-size, map-side Bloom filter, so texts
are winnowed once and only candidate matches are stored or shuffled, even if the benchmark is too large to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.llm.columns import (
    document_version,
    let,
    extract_lowercase_words,
    null_to_empty,
    pack_rows,
    index_range,
    unpack_rows,
)
from commentlens.operators.frames import with_column_once
from commentlens.operators.joins import join_skewed
from commentlens.scratch import materialize

# Matches sequences of ASCII letters, digits and any non-ASCII characters.
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Maximum rows (two longs each) in the broadcast Bloom filter. False positives stay rare up to about 10M fingerprints.
SIEVE_CELLS = 2**21


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, kgram_size: int = 5
) -> DataFrame:
    """Flag the words in each document that match ``window_size`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Shorter items count as one window, and items with no words are ignored.
    ``kgram_size`` is the length of the hashed k-grams and only affects performance. The added columns are:

    * ``n_words`` and ``n_hit``: the total and flagged word counts;
    * ``spans``: the flagged ranges as zero-based word positions, with ``start`` inclusive and ``stop`` exclusive;
    * ``item_ids``: the sorted, distinct ids of matching items. An item with a null id flags words but isn't listed;
    * ``contaminated``: whether any word is flagged.

    Each row is evaluated on its own text, whether its ``doc_id`` is unique, duplicated or null, and produces one
    output row. Input columns are preserved unless an added column has the same name. Null text has no words, long
    text is searched without truncation, and an empty benchmark flags nothing.
    """
    windows = materialize(_item_windows(benchmark, window_size), "benchmark-windows")
    occurrences = materialize(
        _occurrences(docs, windows, window_size, kgram_size), "benchmark-occurrences"
    )
    window_items = windows.select("window", "item_id")
    matched_items = join_skewed(
        occurrences.select("version", "window").distinct(), window_items, "window"
    )
    item_ids = matched_items.groupBy("version").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    contamination = _merge_spans(occurrences).join(item_ids, "version")
    packed_docs = pack_rows(
        docs,
        version=document_version(),
        n_words=F.regexp_count(null_to_empty("text"), F.lit(WORD)),
    )
    return unpack_rows(
        packed_docs.join(contamination, "version", "left"),
        n_words=F.col("n_words").cast("long"),
        n_hit=F.coalesce("n_hit", F.lit(0)),
        spans=F.coalesce("spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.isnotnull("n_hit"),
    )


def apply_bloom_filter(rows: DataFrame, target_fingerprints: DataFrame) -> DataFrame:
    """Keep all rows whose ``fingerprint`` is in ``target_fingerprints``, plus a few false positives.

    Uses a blocked Bloom filter. A fingerprint is a minimum hash, so only its low bits are uniformly distributed.
    These select a block and five bits within it.
    """
    bit_offsets = range(0, 30, 6)
    block_index = F.pmod(
        F.shiftright("fingerprint", bit_offsets.stop), F.lit(SIEVE_CELLS)
    ).alias("cell")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {offset}) & 63))"
            for offset in bit_offsets
        )
    )
    bloom_filter = target_fingerprints.groupBy(block_index).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined = rows.select("*", block_index).join(F.broadcast(bloom_filter), "cell")
    return joined.filter(bit_mask.bitwiseAND(F.col("bits")) == bit_mask).select(
        *rows.columns
    )


def _item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each item's distinct windows as space-separated strings, with their ``length`` in words."""
    items = with_column_once(
        benchmark.select("item_id", "text"),
        "words",
        extract_lowercase_words("text", WORD),
    )
    non_empty_items = items.withColumn(
        "length", F.least(F.size("words"), F.lit(window_size))
    ).filter("length > 0")
    return (
        _with_windows(non_empty_items).select("item_id", "window", "length").distinct()
    )


def _occurrences(
    docs: DataFrame, windows: DataFrame, window_size: int, kgram_size: int
) -> DataFrame:
    """Find every occurrence of a benchmark window in the documents."""
    lengths = {
        window_size,
        *(row.length for row in windows.select("length").distinct().collect()),
    }
    # Look up short items by a power-of-two prefix (1, 2, 4... words) to limit the number of passes over each text.
    span_by_length = {
        length: window_size if length == window_size else 1 << (length.bit_length() - 1)
        for length in sorted(lengths)
    }
    max_length_by_span = {span: length for length, span in span_by_length.items()}

    words = F.col("words")
    prefix_minimizers = [
        F.when(F.col("length") == n, _compute_minimizers(words, span, kgram_size)[0])
        for n, span in span_by_length.items()
    ]
    fingerprinted = windows.withColumn("words", F.split("window", " ")).withColumn(
        "fingerprint", F.coalesce(*prefix_minimizers)
    )
    fingerprints = materialize(
        fingerprinted.select("fingerprint", "length").distinct(),
        "benchmark-fingerprints",
    )

    candidate_runs = materialize(
        apply_bloom_filter(
            _minimizer_runs(docs, max_length_by_span, kgram_size), fingerprints
        ),
        "likely-hits",
    )
    matched_runs = materialize(
        join_skewed(candidate_runs, fingerprints, "fingerprint"), "benchmark-hits"
    )
    candidate_windows = _with_windows(matched_runs).selectExpr(
        "version", "first + offset AS start", "length", "window"
    )
    return join_skewed(candidate_windows, windows.select("window").distinct(), "window")


def _minimizer_runs(
    docs: DataFrame, max_length_by_span: dict[int, int], kgram_size: int
) -> DataFrame:
    """Return one row per run, with its ``fingerprint``, ``first`` position and the ``words`` its windows can cover.

    Using ``inline_outer`` and ``posexplode_outer`` stops Spark from inferring filters that would recompute the arrays.
    """
    words = F.col("words")
    minima = F.col("minima")
    first = F.col("first")
    minimizer_structs = [
        F.struct(
            F.lit(max_length).alias("longest"),
            _compute_minimizers(words, span, kgram_size).alias("minima"),
        )
        for span, max_length in max_length_by_span.items()
    ]
    run_starts = F.filter(
        index_range(F.size(minima)),
        lambda i: ~minima[i].eqNullSafe(F.get(minima, i - 1)),
    )
    runs = (
        docs.select(
            document_version().alias("version"),
            extract_lowercase_words("text", WORD).alias("words"),
        )
        .select("*", F.inline_outer(F.array(*minimizer_structs)))
        .withColumn("changes", run_starts)
        .select("*", F.posexplode_outer("changes").alias("run", "first"))
    )
    last = F.coalesce(F.get("changes", F.col("run") + 1), F.size(minima)) - 1
    run_words = F.slice(words, first + 1, last - first + F.col("longest"))
    return runs.select(
        "version", "first", minima[first].alias("fingerprint"), run_words.alias("words")
    )


def _compute_minimizers(words: Column, span: int, kgram_size: int) -> Column:
    """Return the minimum k-gram hash for each sliding window of ``span`` words."""
    kgram_size = min(kgram_size, span)

    def hash_kgram(start: Column) -> Column:
        return F.xxhash64(
            F.lit(span), *(words[start + offset] for offset in range(kgram_size))
        )

    def compute_sliding_minima(hashes: Column) -> Column:
        starts = index_range(F.size(words) - span + 1)
        return F.transform(
            starts,
            lambda start: F.least(
                *(hashes[start + offset] for offset in range(span - kgram_size + 1))
            ),
        )

    kgram_hashes = F.transform(index_range(F.size(words) - kgram_size + 1), hash_kgram)
    return (
        kgram_hashes
        if kgram_size == span
        else let(kgram_hashes, compute_sliding_minima)
    )


def _with_windows(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per sliding ``window`` of ``length`` words, with its starting ``offset``."""
    exploded = rows.withColumn(
        "offset", F.explode(index_range(F.size("words") - F.col("length") + 1))
    )
    return exploded.withColumn(
        "window",
        F.array_join(F.slice("words", F.col("offset") + 1, F.col("length")), " "),
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent occurrences into spans, and count the words they cover."""
    window_spec = Window.partitionBy("version").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        occurrences.selectExpr("version", "start", "start + length AS stop")
        .distinct()
        .withColumn("after_gap", F.col("start") > previous_max_stop)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy("version", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    return spans.groupBy("version").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
    )
