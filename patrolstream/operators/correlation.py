"""Correlation of features with the label: Pearson, exact Spearman and bounded-error Spearman.

Pearson is one aggregation pass with population covariance and standard deviations per
pair (``covar_pop`` skips rows where either side is null). Spearman replaces each side by its
average rank among the rows where both are present:

* exact: distinct (feature, value, label) combinations with counts; a value's average rank
  comes from running totals of counts in value order (range-partitioned, skew-safe), and the
  rank correlation is a count-weighted Pearson over the combinations;
* approximate: values are first coarsened into histogram cells, and crowded cells are split until
  each holds few rows or one value, so the combination table has a bounded size independent of the
  input and far-off values do not blur the order of the others.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstream.operators.sequence import running_totals
from patrolstream.operators.small import join_small, local_table

MODEL_FEATURES = ["district_code", "x_scaled", "y_scaled", "hour", "minute", "year"]
# Distinct (feature, value) rows up to which value ranks use a per-feature window.
LARGEST = 1e280
CELL_BITS = 14
WINDOW_RANK_LIMIT = 2_000_000


def valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def _pearson_expr(a: Column, b: Column) -> tuple[Column, Column]:
    both = valid(a) & valid(b)
    av = F.when(both, a.cast("double"))
    bv = F.when(both, b.cast("double"))
    n = F.count(av)
    r = F.try_divide(F.covar_pop(av, bv), F.stddev_pop(av) * F.stddev_pop(bv))
    return n, F.when(n >= 2, r)


def pearson_with(df: DataFrame, features: list[str], target: str = "label") -> DataFrame:
    """(feature, n, pearson) of each feature with ``target`` in one aggregation pass."""
    aggs = []
    for f in features:
        n, r = _pearson_expr(F.col(f), F.col(target))
        aggs += [n.alias(f"n__{f}"), r.alias(f"r__{f}")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"n__{f}").cast("long").alias("n"),
                 F.col(f"r__{f}").alias("pearson")) for f in features])).alias("s")).select("s.*")


def pearson_matrix(df: DataFrame, variables: list[str]) -> DataFrame:
    """(a, b, n, pearson) for every ordered pair, over the rows that have both.

    Rows are first summed up by which variables they lack. Within such a group every pair has the same rows, so each
    variable needs one mean and variance there instead of one for each partner. The groups, few at any input size,
    are then put together for each pair.
    """
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i:]]
    values = df.select(*[F.when(valid(F.col(v)), F.col(v).cast("double")).alias(v) for v in variables])
    groups = values.groupBy(*[F.col(v).isNull().alias(f"no__{v}") for v in variables]).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.struct(F.avg(v).alias("mean"), F.var_pop(v).alias("var"), F.min(v).alias("lo"), F.max(v).alias("hi")).alias(v)
          for v in variables],
        *[F.covar_pop(a, b).alias(f"cov__{a}__{b}") for a, b in pairs if a != b])
    parts = groups.select("n", F.inline(F.array(*[
        F.struct(F.lit(a).alias("first"), F.lit(b).alias("second"), F.col(a).alias("x"), F.col(b).alias("y"),
                 (F.col(f"cov__{a}__{b}") if a != b else F.col(a)["var"]).alias("cov")) for a, b in pairs]))).where(
        F.col("x.mean").isNotNull() & F.col("y.mean").isNotNull())

    n, pair = F.col("n"), Window.partitionBy("first", "second")
    for v in ("x", "y"):
        parts = parts.withColumn(f"d{v}", F.col(f"{v}.mean") - F.sum(n * F.col(f"{v}.mean")).over(pair) / F.sum(n).over(pair))
    dx, dy = F.col("dx"), F.col("dy")
    spread = F.sqrt(F.sum(n * (F.col("x.var") + dx * dx))) * F.sqrt(F.sum(n * (F.col("y.var") + dy * dy)))
    varies = (F.min("x.lo") < F.max("x.hi")) & (F.min("y.lo") < F.max("y.hi"))
    found = parts.groupBy("first", "second").agg(
        F.sum(n).alias("n"), F.when(varies, F.try_divide(F.sum(n * (F.col("cov") + dx * dy)), spread)).alias("r"))

    ordered = [(a, b, *((a, b) if (a, b) in pairs else (b, a))) for a in variables for b in variables]
    names = local_table(df.sparkSession, ordered, "a string, b string, first string, second string")
    r = F.when((F.col("a") == F.col("b")) & F.col("r").isNotNull(), F.lit(1.0)).otherwise(F.col("r"))
    return names.join(F.broadcast(found), ["first", "second"], "left").select(
        "a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), r.alias("pearson"))


def _long(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """(feature, v, target) for every feature value present together with the target."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"),
                                 F.when(valid(F.col(f)), F.col(f).cast("double")).alias("v")) for f in features])
    return (df.where(valid(F.col(target)))
            .select(F.col(target).cast("double").alias("t"), F.explode(entries).alias("e"))
            .select("e.feature", "e.v", "t").where(F.col("v").isNotNull()))


def _average_ranks(counts: DataFrame, value_col: str, out_col: str, small: bool) -> DataFrame:
    """Average rank of each value within its feature from (feature, value, c) counts."""
    if small:
        w = Window.partitionBy("feature").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
        cum = counts.withColumn("_cum", F.sum("c").over(w))
    else:
        cum = running_totals(counts, ["feature"], [value_col], "c", "_cum")
    return cum.select("feature", value_col, (F.col("_cum") - (F.col("c") - 1) / 2.0).alias(out_col))


def _weighted_rank_pearson(combos: DataFrame, rank_v: str, rank_t: str, exact_sums: bool = False) -> DataFrame:
    if exact_sums:
        # Doubled ranks are integers, so the weighted sums can be kept as exact decimals.
        dec = "decimal(38,0)"
        c = F.col("c").cast(dec)
        rv, rt = (F.col(rank_v) * 2).cast(dec), (F.col(rank_t) * 2).cast(dec)
    else:
        c = F.col("c").cast("double")
        rv, rt = F.col(rank_v), F.col(rank_t)
    agg = combos.groupBy("feature").agg(
        F.sum("c").alias("n"), F.sum(c * rv).alias("sv"), F.sum(c * rt).alias("st"),
        F.sum(c * rv * rv).alias("svv"), F.sum(c * rt * rt).alias("stt"), F.sum(c * rv * rt).alias("svt"),
        F.min(rv).alias("rv_lo"), F.max(rv).alias("rv_hi"), F.min(rt).alias("rt_lo"), F.max(rt).alias("rt_hi"))
    for col in ("sv", "st", "svv", "stt", "svt"):
        agg = agg.withColumn(col, F.col(col).cast("double"))
    n = F.col("n").cast("double")
    cov = F.col("svt") / n - (F.col("sv") / n) * (F.col("st") / n)
    var_v = F.col("svv") / n - (F.col("sv") / n) * (F.col("sv") / n)
    var_t = F.col("stt") / n - (F.col("st") / n) * (F.col("st") / n)
    varies = (F.col("rv_lo") < F.col("rv_hi")) & (F.col("rt_lo") < F.col("rt_hi"))
    rho = F.when((F.col("n") >= 2) & varies, cov / F.sqrt(var_v * var_t))
    return agg.select("feature", F.col("n").cast("long").alias("n"),
                      F.when(rho.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho))).alias("spearman"))


def _spearman_from_counts(combos: DataFrame, features: list[str], value_small: bool | None,
                          exact_sums: bool = False) -> DataFrame:
    """(feature, n, spearman) from the count ``c`` of each (feature, v, t)."""
    vcounts = combos.groupBy("feature", "v").agg(F.sum("c").alias("c"))
    tcounts = combos.groupBy("feature", "t").agg(F.sum("c").alias("c"))
    if value_small is None:
        value_small = vcounts.limit(WINDOW_RANK_LIMIT + 1).count() <= WINDOW_RANK_LIMIT
    vranks = _average_ranks(vcounts, "v", "rv", value_small)
    tranks = _average_ranks(tcounts, "t", "rt", True)
    joined = join_small(join_small(combos, vranks, ["feature", "v"], "inner"), tranks, ["feature", "t"], "inner")
    result = _weighted_rank_pearson(joined, "rv", "rt", exact_sums)
    names = combos.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(result, "feature", "left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "spearman")


def spearman_with(df: DataFrame, features: list[str], target: str = "label") -> DataFrame:
    """(feature, n, spearman) with tied values sharing their average rank, computed exactly."""
    combos = _long(df, features, target).groupBy("feature", "v", "t").agg(F.count(F.lit(1)).alias("c"))
    return _spearman_from_counts(combos.checkpoint(), features, value_small=None)


def _leading_digits(v: Column, bits: int = CELL_BITS) -> Column:
    """``v`` rounded to its first binary digits, whatever its size (the upper half of a Veltkamp split)."""
    shifted = v * float(2 ** (53 - bits) + 1)
    return shifted - (shifted - v)


def approx_spearman_with(df: DataFrame, features: list[str], target: str = "label") -> DataFrame:
    """(feature, n, spearman) from ranks of values rounded to a few leading digits.

    A cell holds the values that agree in the leading digits of the value itself and of its distances to the
    feature's exact least and greatest value. So cells are narrow where values crowd near zero or either end, and far-off
    values do not blur the others. Values of a cell share its average rank. There are two passes at any input size, and
    the rank tables stay small. Cells depend on the values alone, and sums are exact decimals: partitioning changes nothing.
    Values beyond 1e280 count as 1e280.
    """
    cleaned = df.select(*[F.when(valid(F.col(f)) & valid(F.col(target)), F.greatest(F.least(
        F.col(f).cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))).alias(f) for f in features],
        F.col(target).cast("double").alias("t")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ends = cleaned.agg(*[F.struct(F.min(f), F.max(f)).alias(f) for f in features]).first()
        cells = [F.struct(F.lit(f).alias("feature"), F.when(F.col(f).isNotNull(), F.struct(
            _leading_digits(F.col(f)).alias("own"), _leading_digits(F.col(f) - F.lit(lo)).alias("above"),
            (-_leading_digits(F.lit(hi) - F.col(f))).alias("below"))).alias("v"))
            for f, (lo, hi) in zip(features, ends) if lo is not None]
        if not cells:
            return df.sparkSession.createDataFrame([(f, 0, None) for f in features], "feature string, n long, spearman double")
        combos = cleaned.select("t", F.inline(F.array(*cells))).where(F.col("v").isNotNull()).groupBy("feature", "v", "t").agg(
            F.count(F.lit(1)).alias("c")).checkpoint()
    finally:
        cleaned.unpersist()
    return _spearman_from_counts(combos, features, value_small=None, exact_sums=True)
