"""Jobs that apply each corpus operator to a full table in a data directory and return a compact per-row summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import chat, pieces, warc
from commentlens.llm.columns import let, null_to_empty
from commentlens.llm.corpus import (
    TOXICITY_THRESHOLD,
    learn_corpus_lexicon,
    is_held_out,
    read_spread,
    read_table,
)
from commentlens.llm.decontamination import with_contamination
from commentlens.llm.line_dedup import drop_repeated_lines
from commentlens.llm.reputation import fit_reputation
from commentlens.llm.sharding import regular_layout, assign_shard, write_shards
from commentlens.llm.simhash import with_near_duplicates
from commentlens.llm.top_k import fixed_point, top_inner_products
from commentlens.llm.toxicity import with_toxicity
from commentlens.llm.url_filter import ALLOW, BLOCK, Rule, url_host, with_url_verdicts
from commentlens.llm.vocabulary import load_vocabulary
from commentlens.scratch import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
MARKUP = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)"


def line_dedup(
    spark: SparkSession, data_dir: str, *, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Deduplicate lines across documents; return total and dropped line counts and a hash of the remaining text."""
    deduped = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), min_length, min_documents
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_revisit_bytes: int = 1000
) -> DataFrame:
    """Write all pages to indexed WARC files, then read each URL back and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    warc.write_archive(pages, archive_dir, min_revisit_bytes)
    return warc.read_urls(pages, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding reproduces the original text."""
    return pieces.round_trip(
        read_spread(spark, data_dir, "documents"), load_vocabulary(model_file)
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Measure benchmark contamination per document: the overlapping word count and the matching benchmark items."""
    docs = read_spread(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return with_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clustered = with_near_duplicates(
        read_spread(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return clustered.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    shards: int = 8
) -> DataFrame:
    """Write documents to shards by id; return each one's location and its assignment if one more shard were added.

    ``size`` is the text's byte length plus one separator. A ``law`` of ``key`` means that the assignment depends on
    the id and the shard count.
    """
    shard_dir = output_dir or new_scratch_path(spark, "shards")
    sharded = write_shards(
        read_table(spark, data_dir, "documents"), shard_dir, regular_layout(shards)
    )
    text_bytes = null_to_empty("text").cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard("doc_id", regular_layout(shards + 1)).alias("grown_shard"),
    )


def chat_examples(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_turn_end: bool = False,
    turns_per_part: int = 1024
) -> DataFrame:
    """Format each conversation as ChatML with per-segment loss flags, and validate its turn order.

    Each conversation produces one row, or several if it has more than ``turns_per_part`` turns.
    """
    template = chat.ChatTemplate(learn_turn_end=learn_turn_end)
    parts = chat.format_parts(
        read_table(spark, data_dir, "conversations"), template, turns_per_part
    )
    return parts.withColumn("text", chat.full_text("segments"))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bad_rate: float = 0.3,
    exact_bound: bool = False
) -> DataFrame:
    """Allow or block each page's URL using the static rules, falling back to its host's junk page rate.

    Pages are unlabelled, so labels come from a heuristic: a page is junk if it has little text or a high symbol ratio.
    """
    pages = read_table(spark, data_dir, "pages")
    reputation = fit_reputation(
        pages.select(url_host("url").alias("host"), _is_junk("html").alias("is_bad"))
    )
    verdicts = with_url_verdicts(
        pages, reputation, URL_RULES, max_bad_rate, exact_bound=exact_bound
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a lexicon trained on the labels outside the holdout set."""
    scored = with_toxicity(
        read_spread(spark, data_dir, "documents"), learn_corpus_lexicon(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024
) -> DataFrame:
    """For each id divisible by ``query_every``, return the top ``k`` other embeddings by fixed-point inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", fixed_point("embedding", scale).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def _is_junk(
    html: str, min_characters: int = 200, max_symbol_ratio: float = 0.1
) -> Column:
    """Flag pages with too little text or too many symbols. Null HTML returns null, leaving the page unlabelled."""

    def is_junk(visible_text: Column) -> Column:
        symbol_count = F.regexp_count(visible_text, F.lit(r"[#$%&*+=@^_|~]"))
        return (F.length(visible_text) < min_characters) | (
            symbol_count > max_symbol_ratio * F.length(visible_text)
        )

    return let(F.regexp_replace(html, MARKUP, ""), is_junk)
