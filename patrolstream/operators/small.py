"""Joining a small derived table onto a large one.

A per-batch or per-label table (bounds, model parameters, offsets) is collected only when it
has at most ``limit`` rows; it is then re-created as a local relation and broadcast, so the
large side is never shuffled and the small side is computed once. Above the limit the two
sides are joined normally and the optimizer chooses a shuffle join.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL_TABLE_LIMIT = 100_000
# Model tables carry an array of per-label parameters per row, so fewer rows fit.
MODEL_TABLE_LIMIT = 10_000


def local_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small table held in the plan itself; one made from a list of rows starts Python workers each time it is read."""
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame(pa.table({name: pa.array([row[i] for row in rows]) for i, name in enumerate(names)}), schema)


def collect_bounded(df: DataFrame, limit: int = SMALL_TABLE_LIMIT):
    """The rows of ``df`` if there are at most ``limit`` of them, else None."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", limit: int = SMALL_TABLE_LIMIT
               ) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` only when its row count is within ``limit``."""
    rows = collect_bounded(small, limit)
    if rows is None:
        return big.join(small, on, how)
    local = big.sparkSession.createDataFrame(rows, small.schema)
    return big.join(F.broadcast(local), on, how)
