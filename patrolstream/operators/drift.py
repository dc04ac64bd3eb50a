"""How far batches move from one another in their coordinate bounds and label mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOUNDS = ("x_min", "x_max", "y_min", "y_max")


def label_shift(shares: DataFrame, batches: DataFrame) -> DataFrame:
    """Half the summed difference of label shares between each batch and the one before: 0 same mix, 1 nothing in common.

    ``shares``: batch_id, label (null is a label of its own), share. ``batches``: batch_id, previous_batch_id.
    """
    own = shares.select("batch_id", "label", "share")
    before = batches.join(shares.withColumnRenamed("batch_id", "previous_batch_id"), "previous_batch_id").select(
        "batch_id", "label", (-F.col("share")).alias("share"))
    return own.unionByName(before).groupBy("batch_id", "label").agg(F.sum("share").alias("difference")).groupBy(
        "batch_id").agg((F.sum(F.abs("difference")) / 2).alias("label_shift"))


def batch_drift(bounds: DataFrame, shares: DataFrame, limit: float = 0.1) -> DataFrame:
    """Each batch's bounds minus those of the previous batch, its label shift, and whether scaling moves too far.

    ``flagged``: a bound moved by more than ``limit`` times the previous batch's range of that coordinate. Null shifts flag
    nothing; the first batch has no shifts.
    """
    order = Window.orderBy("batch_id")  # one row per batch
    moved = bounds.select("batch_id", F.lag("batch_id").over(order).alias("previous_batch_id"),
                          *[c for b in BOUNDS for c in (F.col(b), F.lag(b).over(order).alias(f"previous_{b}"))])

    def too_far(bound: str) -> Column:
        axis = bound[0]
        allowed = limit * (F.col(f"previous_{axis}_max") - F.col(f"previous_{axis}_min"))
        return F.coalesce(F.abs(F.col(bound) - F.col(f"previous_{bound}")) > allowed, F.lit(False))

    flagged = too_far(BOUNDS[0]) | too_far(BOUNDS[1]) | too_far(BOUNDS[2]) | too_far(BOUNDS[3])
    shifts = moved.select("batch_id", "previous_batch_id", *[
        (F.col(b) - F.col(f"previous_{b}")).alias(f"{b}_shift") for b in BOUNDS], flagged.alias("flagged"))
    return shifts.join(label_shift(shares, shifts.select("batch_id", "previous_batch_id")), "batch_id").select(
        "batch_id", "previous_batch_id", *[f"{b}_shift" for b in BOUNDS],
        F.when(F.col("previous_batch_id").isNotNull(), F.col("label_shift")).alias("label_shift"), "flagged")
