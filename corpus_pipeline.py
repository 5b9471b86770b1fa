"""Pipeline that converts raw documents to token IDs for training. Entry point: ``run(spark, sf_dir)``.

``sf_dir`` contains ``documents``, their toxicity ``labels`` and the ``benchmark`` used for decontamination. Each stage
reads the previous stage's full output and is materialized to the shared scratch directory, so a lost executor costs
at most one stage's work. All stages but the last preserve their input columns, regardless of name. Empty input gives
empty output, null text is treated as an empty string, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import pieces
from commentlens.llm.columns import pack_rows, unpack_rows
from commentlens.llm.corpus import (
    TOXICITY_THRESHOLD,
    learn_corpus_lexicon,
    read_spread,
    read_table,
)
from commentlens.llm.decontamination import with_contamination
from commentlens.llm.line_dedup import drop_repeated_lines
from commentlens.llm.simhash import drop_near_duplicates
from commentlens.llm.toxicity import with_toxicity
from commentlens.llm.vocabulary import load_vocabulary
from commentlens.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or higher. Keep all rows if the labels provide no training signal."""
    scored_df = with_toxicity(
        _pack_original_row(docs), learn_corpus_lexicon(spark, sf_dir)
    )
    return unpack_rows(scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the first document, and update ``n_chars``.

    No rows are dropped, even if their text becomes empty. Rows with the same ID are treated as one document, and
    rows with a null ID are left unchanged.
    """
    cleaned_df = drop_repeated_lines(_pack_original_row(docs))
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = F.when(F.col("n_dropped") > 0, text_length).otherwise(
            F.col("row.n_chars")
        )
    return unpack_rows(cleaned_df, **updated_cols)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate cluster. All texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    flagged_df = with_contamination(
        _pack_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_rows(flagged_df.filter(~F.col("contaminated")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and whether decoding restores the text."""
    return pieces.round_trip(docs, load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_spread(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside ``doc_id`` and ``text``, so operators can't overwrite input columns."""
    return pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
