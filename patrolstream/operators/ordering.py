"""Arrival order, first record per label, sorted and previewed feature rows, anchor rows.

None of these uses an unpartitioned window: global numbering goes through range
partitioning (``sequence``), first-per-group is a partial aggregate, and per-batch previews
use a ranked window that Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolstream.operators.sequence import global_positions
from patrolstream.operators.small import collect_bounded

ARRIVAL_ORDER = ("batch_id", "received_at", "row_id")
ANCHOR_COLUMNS = ["district_code", "x_scaled", "y_scaled", "hour", "minute", "year", "label"]
ANCHOR_LIMIT = 10_000


def arrival_order(records: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """(row_id, batch_id, arrival): 1-based position of each distinct record in arrival order."""
    keyed = records.select(*dict.fromkeys(["row_id", *order]))
    return global_positions(keyed, list(order), "arrival").select("row_id", "batch_id", "arrival")


def first_per_group(df: DataFrame, group_col: str, order_cols, keep_cols) -> DataFrame:
    """The row with the smallest ``order_cols`` of each non-null group, by a partial aggregate."""
    key = F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_keep_{c}") for c in keep_cols])
    first = df.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(F.min(key).alias("_first"))
    return first.select(group_col, *[F.col(f"_first._keep_{c}").alias(c) for c in keep_cols])


def first_row_per_label(records: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """(label, row_id, batch_id, arrival) of the earliest-arriving record of every label.

    Nothing is sorted but the first keys, one for each entry of the label dictionary: every record is
    counted under the number of first keys it comes after, and running sums of the counts are the positions.
    """
    keyed = records.select("label", F.struct(*order).alias("key"))
    firsts = keyed.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("key").alias("key"))
    numbered = firsts.withColumn("passed", F.row_number().over(Window.orderBy("key")) - 1)
    all_firsts = firsts.agg(F.collect_list("key").alias("firsts"))
    counts = keyed.crossJoin(F.broadcast(all_firsts)).groupBy(
        F.size(F.filter("firsts", lambda first: first < F.col("key"))).alias("passed")).count()
    positions = counts.select("passed", F.sum("count").over(Window.orderBy("passed")).alias("arrival"))
    return numbered.join(positions, "passed").select("label", "key.row_id", "key.batch_id", "arrival")


def extract_anchors(feats: DataFrame) -> DataFrame:
    """One feature row per label: the record with the smallest row_id, sorted by label."""
    keep = [c for c in ANCHOR_COLUMNS if c != "label"]
    first = first_per_group(feats, "label", ["row_id"], keep)
    return first.select(*ANCHOR_COLUMNS).orderBy("label")


def sort_by_label(feats: DataFrame) -> DataFrame:
    """Feature rows ordered by label (nulls last), then row_id."""
    return feats.orderBy(F.col("label").asc_nulls_last(), F.col("row_id").asc())


def preview(feats: DataFrame, n: int = 20, group_col: str = "batch_id", order_col: str = "row_id") -> DataFrame:
    """The ``n`` first rows of every group, ordered by group then ``order_col``."""
    w = Window.partitionBy(group_col).orderBy(order_col)
    ranked = feats.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
    return ranked.orderBy(group_col, order_col)


def append_anchors(train: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every batch's training rows plus all anchor rows, aligned by column name.

    The anchor table must be small (it is checked); it is embedded as a literal array and
    exploded once per batch holding training rows, so no join is needed.
    """
    rows = collect_bounded(anchors.select(*ANCHOR_COLUMNS), ANCHOR_LIMIT)
    if rows is None:
        raise ValueError(f"anchor table exceeds {ANCHOR_LIMIT} rows")
    schema = anchors.select(*ANCHOR_COLUMNS).schema
    literal = F.array(*[F.struct(*[F.lit(r[c]).cast(schema[c].dataType).alias(c) for c in ANCHOR_COLUMNS])
                        for r in rows])
    batches = train.select("batch_id").distinct()
    anchor_rows = batches.select("batch_id", F.explode(literal).alias("_a")).select(
        "batch_id", F.lit(None).cast("long").alias("row_id"), F.lit(True).alias("is_anchor"),
        *[F.col(f"_a.{c}").alias(c) for c in ANCHOR_COLUMNS])
    data_rows = train.select("batch_id", "row_id", F.lit(False).alias("is_anchor"), *ANCHOR_COLUMNS)
    return data_rows.unionByName(anchor_rows)
