"""Placing records in weighted shards by rendezvous hashing.

Every (key, shard) pair gets a pseudo-random waiting time ``-ln(u) / weight`` and a record goes to
the shard with the shortest one. A shard receives records in proportion to its weight, and a new
shard only takes records: every record either keeps its place or moves to the new shard.
The placement is a column expression, so it needs no shuffle and no state.

Null keys count as one key of their own. Columns named like the output are replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstream.session import ensure_checkpoint_dir

_PARTITION_BITS = 33


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of ``key`` among ``weights`` (shard number to positive weight)."""
    if not weights or any(w <= 0 for w in weights.values()):
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight"))
                       for s, w in sorted(weights.items())])
    text_key = key.cast("string")

    def waiting(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(text_key, shard["shard"]), 11) + 0.5) / float(2 ** 53)
        return F.struct((-F.ln(uniform) / shard["weight"]).alias("wait"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, waiting))["shard"]


def number_rows(df: DataFrame, group: str, out_col: str = "slot") -> DataFrame:
    """Add ``out_col`` = 0, 1, 2, ... without gaps inside each value of ``group``.

    Rows are numbered inside (group, input partition) and offset by the counts of earlier
    partitions, so no task holds a whole group. The rows are checkpointed first: both the counts
    and the numbers must see the same partitions even when an executor is lost. Pass narrow rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = [c for c in df.columns if c.lower() != out_col.lower()]
    rows = df.select(F.col(f"`{group}`").alias("of"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                     F.monotonically_increasing_id().alias("at")).checkpoint()
    rows = rows.withColumn("part", F.shiftright("at", _PARTITION_BITS))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("of", "part").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("of").alias("o"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("of", "part").orderBy("at")) - 1
    numbered = rows.withColumn("inside", inside)
    return (numbered.join(offsets, F.col("of").eqNullSafe(F.col("o")) & (F.col("part") == F.col("p")))
            .select("row.*", (F.col("before") + F.col("inside")).cast("long").alias(out_col)))
