"""Enrich each comment with its country, sentiment and key phrases.

All transformations support streaming, and none shuffles the comments when the word lists are of typical size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.phrases import best_phrases, phrase_summary
from commentlens.functions.sentiment import SentimentRules
from commentlens.operators.lookup import WordList

UNKNOWN_COUNTRY = "Unknown"
CORE_RULES = SentimentRules()


def with_country(comments: DataFrame, subreddit_countries: DataFrame) -> DataFrame:
    """Add ``country`` by looking up the lower-cased ``subreddit``, defaulting to ``Unknown``."""
    country_lookup = subreddit_countries.select(
        F.col("subreddit").alias("_community"), "country"
    )
    joined = comments.join(
        country_lookup, F.lower("subreddit") == F.col("_community"), "left"
    )
    return joined.drop("_community").fillna({"country": UNKNOWN_COUNTRY})


def with_iso_code(rows: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Add the ``iso_code`` for ``country``, or null if there is no match."""
    return rows.join(country_codes, "country", "left").select(*rows.columns, "iso_code")


def with_sentiment(
    comments: DataFrame, lexicon: DataFrame, rules: SentimentRules = CORE_RULES
) -> DataFrame:
    """Compute ``sentiment_score`` (-1 to 1) from ``body``. The score is null if there is no text."""
    return make_scorer(lexicon, rules)(comments)


def make_scorer(
    lexicon: DataFrame, rules: SentimentRules = CORE_RULES
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``with_sentiment`` transform that loads the lexicon once and can be reused across batches."""
    vocabulary = WordList(rules.vocabulary(lexicon))
    return lambda comments: vocabulary.apply(
        comments, rules.score(), "body", "sentiment_score"
    )


def sentiment_words(
    comments: DataFrame, lexicon: DataFrame, rules: SentimentRules = CORE_RULES
) -> DataFrame:
    """Explode each comment to one row per sentiment ``word`` in its ``body``, with the ``value`` it contributes."""
    with_values = WordList(rules.vocabulary(lexicon)).apply(
        comments, rules.word_values(), "body", "_values"
    )
    return _explode_items(with_values, "_values").drop("_at")


def with_phrase_summary(comments: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Set ``keywords`` to the comma-separated key phrases of ``body``, and add ``phrase_count`` and ``top_score``."""
    return _with_summary_columns(comments, WordList(stop_words))


def with_keywords(comments: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Set ``keywords`` to the comma-separated key phrases of ``body``, best first, or null if there are none."""
    return with_phrase_summary(comments, stop_words).drop("phrase_count", "top_score")


def top_phrases(documents: DataFrame, stop_words: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` distinct phrases in each document's ``text``, one per row, with ``phrase_rank``."""
    ranked = WordList(stop_words).apply(documents, best_phrases(limit), "text", "_best")
    return (
        _explode_items(ranked, "_best")
        .withColumn("phrase_rank", F.col("_at") + 1)
        .drop("_at")
    )


def enrich(comments: DataFrame, read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Add ``sentiment_score``, ``keywords`` and ``country``. ``read_table`` loads the lookup tables by name."""
    return make_enricher(read_table)(comments)


def make_enricher(
    read_table: Callable[[str], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Build an ``enrich`` transform that loads the word lists once and can be reused across batches."""
    add_sentiment = make_scorer(read_table("lexicon"))
    stop_words = WordList(read_table("stop_words"))
    countries = read_table("subreddit_countries")

    def enrich_batch(comments: DataFrame) -> DataFrame:
        return with_country(
            _with_summary_columns(add_sentiment(comments), stop_words).drop(
                "phrase_count", "top_score"
            ),
            countries,
        )

    return enrich_batch


def _with_summary_columns(comments: DataFrame, stop_words: WordList) -> DataFrame:
    summarised = stop_words.apply(
        comments.drop("keywords"), phrase_summary(), "body", "_summary"
    )
    return summarised.select("*", "_summary.*").drop("_summary")


def _explode_items(rows: DataFrame, array_column: str) -> DataFrame:
    """Explode an array of structs and flatten their fields, keeping each element's position as ``_at``.

    Uses an outer explode because Spark would filter out empty arrays before a plain one, computing the arrays twice.
    """
    exploded = rows.select(
        "*", F.posexplode_outer(array_column).alias("_at", "_item")
    ).filter(F.col("_at").isNotNull())
    return exploded.select("*", "_item.*").drop(array_column, "_item")
