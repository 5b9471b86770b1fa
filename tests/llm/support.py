"""Helpers for building small documents in the corpus tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"
# Intermediate column names used by the operators, plus some names that require quoting.
CONFLICTING_COLUMNS = "row version line dropped words window first part order keeper site pages judgement _salt a.b c`d".split()

VOCABULARY = [
    prefix + suffix
    for prefix in "ba de fi go ku lé mo nü pa ri".split()
    for suffix in "l m n ra s to ve".split()
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, each with its own name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples and add the conflicting columns."""
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


def check_and_collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the conflicting columns are unchanged, then return the given columns as sorted tuples."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[column] for column in columns) for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
