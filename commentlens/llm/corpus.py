"""Read the tables in a corpus directory and train the toxicity lexicon on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm.lexicon_learning import learn_lexicon
from commentlens.llm.toxicity import Lexicon
from commentlens.sources.dataset import Dataset

FOLDS = 5
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` without enforcing a schema."""
    return spark.read.parquet(Dataset(spark, data_dir).path(name))


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning across all cores if it has too few files."""
    return Dataset(spark, data_dir).spread(read_table(spark, data_dir, name), name)


def is_held_out() -> Column:
    """Return true for the 20% of ``doc_id`` values whose labels are held out for evaluation and never trained on."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0,
        F.lit(False),
    )


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on ``documents`` and ``labels``, excluding the holdout labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return learn_lexicon(read_table(spark, data_dir, "documents"), train_labels)
