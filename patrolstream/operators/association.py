"""Association between named values: how much one column tells about another, whatever codes stand for the values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cramers_v(df: DataFrame, features: list[str], target: str = "label") -> DataFrame:
    """Bias-corrected Cramér's V of each feature with ``target``, over rows where both are present.

    Returns feature, n, n_values and association, one row per feature; association is null for fewer than two
    rows or where one side has a single value or never repeats one. Only counts are shuffled, never rows.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features]))
    cells = (df.where(F.col(target).isNotNull()).select(F.col(target).alias("target"), pairs.alias("pair"))
             .where("pair.value is not null").groupBy("pair.feature", "pair.value", "target").agg(F.count(F.lit(1)).alias("cell")))
    totals = cells.groupBy("feature", "target").agg(F.sum("cell").alias("total"))
    values = cells.join(totals, ["feature", "target"]).groupBy("feature", "value").agg(
        F.sum("cell").alias("rows"), F.sum(F.col("cell").cast("double") * F.col("cell") / F.col("total")).alias("squares"))
    sums = values.groupBy("feature").agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("r"),
                                         (F.sum(F.col("squares") / F.col("rows")) - 1).alias("phi"))
    targets = totals.groupBy("feature").agg(F.count(F.lit(1)).alias("k"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    r, k, others = F.col("r").cast("double"), F.col("k").cast("double"), F.nullif(F.col("n") - 1, F.lit(0))
    excess = F.greatest(F.lit(0.0), F.col("phi") - (r - 1) * (k - 1) / others)
    room = F.least(r - (r - 1) * (r - 1) / others, k - (k - 1) * (k - 1) / others) - 1
    return names.join(sums, "feature", "left").join(targets, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("r", F.lit(0)).cast("long").alias("n_values"),
        F.when(F.col("n") >= 2, F.sqrt(excess / F.nullif(room, F.lit(0.0)))).alias("association"))
