"""Default word lists and country mappings for seeding a new data directory."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.text import words
from commentlens.sources.schemas import INPUT_SCHEMAS

# Subreddits tracked by default, mapped to their countries.
COMMUNITY_COUNTRIES = {
    "india": "India",
    "usa": "USA",
    "unitedkingdom": "United Kingdom",
    "australia": "Australia",
    "askarussian": "Russia",
    "china": "China",
    "japan": "Japan",
    "southkorea": "SouthKorea",
}
# ISO 3166 codes shown in the country summary; unmapped countries get null.
ISO_CODES = {
    "India": "IN",
    "USA": "US",
    "United Kingdom": "GB",
    "Australia": "AU",
    "Russia": "RU",
    "Japan": "JP",
    "China": "CN",
}

# English modifiers that intensify, diminish or negate a following sentiment word, and the weight of the first two kinds.
INTENSIFIERS = """
    absolutely amazingly completely considerably deeply enormously entirely especially exceptionally extremely fully
    greatly highly hugely incredibly intensely more most particularly quite really remarkably so substantially
    thoroughly totally tremendously unbelievably unusually utterly very
""".split()
DIMINISHERS = "almost barely hardly kinda less little marginally occasionally partly scarcely slightly somewhat".split()
NEGATORS = """
    ain't aren't can't cannot couldn't despite didn't doesn't don't hadn't hasn't haven't isn't neither never none
    nor not nothing nowhere rarely seldom shouldn't wasn't weren't without won't wouldn't
""".split()
BOOSTER_WEIGHT = 0.293


def default_countries(spark: SparkSession) -> DataFrame:
    """Build the default ``subreddit_countries`` table."""
    return spark.createDataFrame(
        COMMUNITY_COUNTRIES.items(), INPUT_SCHEMAS["subreddit_countries"]
    )


def default_country_codes(spark: SparkSession) -> DataFrame:
    """Build the default ``country_codes`` table."""
    return spark.createDataFrame(ISO_CODES.items(), INPUT_SCHEMAS["country_codes"])


def default_stop_words(spark: SparkSession, language: str) -> DataFrame:
    """Load Spark's default stop words for a language. Contractions are split into two tokens at the apostrophe."""
    stop_words = spark.createDataFrame(
        StopWordsRemover.loadDefaultStopWords(language), "string"
    )
    return stop_words.select(F.explode(words("value")).alias("word")).distinct()


def load_valence_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Build a ``lexicon`` from the English modifiers and a TSV file whose first two columns are word and valence."""
    modifiers = [
        *((word, "booster", BOOSTER_WEIGHT) for word in INTENSIFIERS),
        *((word, "booster", -BOOSTER_WEIGHT) for word in DIMINISHERS),
        *((word, "negator", None) for word in NEGATORS),
    ]
    modifiers_df = spark.createDataFrame(modifiers, INPUT_SCHEMAS["lexicon"])
    ratings = (
        spark.read.csv(path, "word string, weight double", sep="\t", quote="")
        .dropna()
        .filter("weight <> 0")
    )
    valences = ratings.groupBy(F.lower("word").alias("word")).agg(
        F.avg("weight").alias("weight")
    )
    return modifiers_df.unionByName(
        valences.join(modifiers_df, "word", "left_anti").withColumn(
            "kind", F.lit("valence")
        )
    )
