"""Per-term numeric columns and their matrix-free product with the term co-occurrence matrix.

The product sums the values of each comment's terms, scales the sum by the comment's weight, and adds it to
the result for each of those terms. This takes one pass over the comments and is linear in their length.

Algorithms written against ``TermValues`` run on either backend: ``values[name]`` is a pandas Series or a
Spark Column, and both support the same arithmetic.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from commentlens.functions.measures import sum_columns
from commentlens.operators.joins import fits_broadcast, join_skewed
from commentlens.scratch import materialize

# Approximate limit on the number of partial products that one node receives during the tree reduction.
FAN_IN = 8
# Bounds task memory: a task holds about a dozen copies of the values it multiplies, at 8 bytes per value.
NUMBERS_PER_PASS = 2**20


class BroadcastValues:
    """Backend for a term table small enough to broadcast, which avoids shuffling the comments.

    As in Spark MLlib, the comments are cached as blocks of indices, and dense partial results are summed
    with ``treeReduce``, which has no DataFrame equivalent.
    """

    def __init__(self, comments: DataFrame, table: DataFrame):
        self._spark = comments.sparkSession
        terms = table.toArrow().sort_by("term")
        self._values = terms.to_pandas()
        self._schema = terms.schema
        vocabulary = self._spark.sparkContext.broadcast(terms["term"])

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = pc.index_in(batch["terms"].flatten(), vocabulary.value)
                rows = (
                    pc.list_parent_indices(batch["terms"])
                    .filter(codes.is_valid())
                    .cast(pa.int32())
                )
                block = {
                    "rows": rows,
                    "codes": codes.drop_null(),
                    "weights": batch["weight"],
                }
                yield pa.record_batch(
                    {
                        name: [values.to_numpy().tobytes()]
                        for name, values in block.items()
                    }
                )

        blocks_df = comments.select("terms", "weight").mapInArrow(
            encode_blocks, "rows binary, codes binary, weights binary"
        )
        self.blocks = blocks_df.rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def __getitem__(self, name: str) -> pd.Series:
        return self._values[name]

    def update(self, columns: dict[str, pd.Series]) -> None:
        """Replace the given columns."""
        self._values = self._values.assign(**columns)

    def totals(self, *columns: pd.Series) -> list[float]:
        """Sum each column over all terms."""
        return [float(column.sum()) for column in columns]

    def multiply(self, names: Sequence[str]) -> list[pd.Series]:
        """Multiply each named column by the co-occurrence matrix.

        Larger vocabularies process fewer columns per pass, so task memory doesn't grow with the table.
        """
        columns_per_pass = max(NUMBERS_PER_PASS // max(len(self._values), 1), 1)
        return [
            product
            for group in batched(names, columns_per_pass)
            for product in self._multiply_in_one_pass(group)
        ]

    def _multiply_in_one_pass(self, names: Sequence[str]) -> list[pd.Series]:
        vectors = self._spark.sparkContext.broadcast(
            np.array([self._values[name] for name in names])
        )

        def multiply_partition(blocks: Iterator[Row]) -> Iterator[np.ndarray]:
            products = np.zeros(vectors.value.shape)
            for block in blocks:
                rows, codes = (
                    np.frombuffer(indices, np.int32).astype(np.intp)
                    for indices in block[:2]
                )
                weights = np.frombuffer(block.weights)
                for vector, product in zip(vectors.value, products):
                    np.add.at(
                        product,
                        codes,
                        (np.bincount(rows, vector[codes], len(weights)) * weights)[
                            rows
                        ],
                    )
            yield products

        depth = max(math.ceil(math.log(self.blocks.getNumPartitions(), FAN_IN)), 1)
        products = self.blocks.mapPartitions(multiply_partition).treeReduce(
            np.add, depth
        )
        vectors.destroy()
        return [pd.Series(product) for product in products]

    def to_frame(self) -> DataFrame:
        """Return the current values as a DataFrame."""
        return self._spark.createDataFrame(
            pa.Table.from_pandas(self._values, self._schema)
        )


class JoinedValues:
    """Backend for a term table of any size, which stays distributed and is joined to the comments."""

    def __init__(self, comments: DataFrame, table: DataFrame):
        self._comments = comments
        self._values = table
        self._columns = table.columns

    def __getitem__(self, name: str) -> Column:
        return F.col(name)

    def update(self, columns: dict[str, Column]) -> None:
        """Replace the given columns."""
        self._values = materialize(
            self._values.withColumns(columns).select(*self._columns), "term-values"
        )

    def totals(self, *columns: Column) -> list[float]:
        """Sum each column over all terms."""
        return [
            total or 0.0 for total in self._values.agg(*map(F.sum, columns)).first()
        ]

    def multiply(self, names: Sequence[str]) -> list[Column]:
        """Multiply each named column by the co-occurrence matrix. The results are valid until the next update."""
        comment_terms_df = self._comments.select("id", F.explode("terms").alias("term"))
        joined_df = join_skewed(
            comment_terms_df,
            self._values.select("term", "comment_count", *names),
            "term",
            "comment_count",
        )
        comment_sums_df = self._comments.join(
            joined_df.groupBy("id").agg(*sum_columns(*names)), "id"
        )
        weighted_sums = [
            F.sum(F.col(name) * F.col("weight")).alias(f"{name}_product")
            for name in names
        ]
        products_df = (
            comment_sums_df.withColumn("term", F.explode("terms"))
            .groupBy("term")
            .agg(*weighted_sums)
        )
        self._values = materialize(
            self.to_frame().join(products_df, "term"), "term-products"
        )
        return [F.col(name) for name in products_df.columns[1:]]

    def to_frame(self) -> DataFrame:
        """Return the current values as a DataFrame."""
        return self._values.select(*self._columns)


TermValues = BroadcastValues | JoinedValues


@contextmanager
def term_values(comments: DataFrame, table: DataFrame) -> Iterator[TermValues]:
    """Yield a backend, chosen by size, for a table of ``term``, ``comment_count`` and other numeric columns.

    The comments must be materialized and have an ``id``, distinct ``terms`` and a ``weight``.
    """
    table = materialize(table, "term-values")
    if not fits_broadcast(table):
        yield JoinedValues(comments, table)
        return
    values = BroadcastValues(comments, table)
    try:
        yield values
    finally:
        values.blocks.unpersist()
