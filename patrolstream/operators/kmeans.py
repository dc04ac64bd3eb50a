"""Incremental k-means: one assign-and-average step per batch.

Batches are applied in order because each batch is assigned to the centres left by the one
before. Each step is one Spark job over that batch's points only (the point table is written
partitioned by batch_id, so the scan prunes to one partition); the eight centres travel to the
executors as a literal, and only per-cluster counts and sums (eight rows) come back.

Update rule: a centre c of weight n receiving m points with sum s becomes (n c + s) / (n + m)
with weight n + m. Ties in assignment go to the lowest cluster index.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

KMEANS_FEATURES = ["district_code", "x_scaled", "y_scaled", "hour"]

CENTRES_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("cluster", IntegerType()),
    StructField("weight", LongType()), StructField("center", ArrayType(DoubleType())),
])


def point_column(features=KMEANS_FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in features])


def centres_literal(centres: list[list[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])


def nearest(point: Column, centres: Column) -> Column:
    """struct(distance_sq, cluster) of the nearest centre; ties go to the lowest cluster."""
    def dist(c):
        return F.aggregate(F.zip_with(c, point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    return F.array_min(F.transform(centres, lambda c, i: F.struct(dist(c).alias("distance_sq"),
                                                                   i.cast("int").alias("cluster"))))


def batch_cluster_sums(points: DataFrame, centres: list[list[float]], dims: int) -> dict[int, tuple[int, list]]:
    """Assign points to ``centres`` and return {cluster: (count, per-dimension sums)}."""
    near = points.select(nearest(F.col("p"), centres_literal(centres))["cluster"].alias("cluster"), "p")
    agg = near.groupBy("cluster").agg(F.count(F.lit(1)).alias("m"),
                                      *[F.sum(F.col("p")[j]).alias(f"s{j}") for j in range(dims)])
    return {int(r["cluster"]): (int(r["m"]), [float(r[f"s{j}"]) for j in range(dims)]) for r in agg.collect()}


def apply_step(centres: list[list[float]], weights: list[int], sums: dict[int, tuple[int, list]]):
    new_c, new_w = [list(c) for c in centres], list(weights)
    for k, (m, s) in sums.items():
        n = weights[k]
        new_c[k] = [(n * c + sj) / (n + m) for c, sj in zip(centres[k], s)]
        new_w[k] = n + m
    return new_c, new_w


def incremental_kmeans(points_by_batch: DataFrame, batch_ids: list[int], seeds: list[list[float]],
                       seed_weights: list[int] | None = None) -> list[tuple[int, int, int, list[float]]]:
    """Centres after every batch: [(batch_id, cluster, weight, center)].

    ``points_by_batch`` has columns batch_id and p (array of doubles); it should be stored
    partitioned by batch_id so each step reads one batch.
    """
    centres = [list(map(float, c)) for c in seeds]
    weights = list(seed_weights or [0] * len(seeds))
    dims = len(centres[0]) if centres else 0
    out = []
    for b in batch_ids:
        sums = batch_cluster_sums(points_by_batch.where(F.col("batch_id") == F.lit(b)), centres, dims)
        centres, weights = apply_step(centres, weights, sums)
        out += [(int(b), k, int(weights[k]), list(centres[k])) for k in range(len(centres))]
    return out


def assign(rows: DataFrame, centres_by_batch: DataFrame, features=KMEANS_FEATURES) -> DataFrame:
    """Add cluster and distance_sq using the centres of each row's batch (batch_id, centres array)."""
    from patrolstream.operators.small import MODEL_TABLE_LIMIT, join_small
    joined = join_small(rows, centres_by_batch, ["batch_id"], "inner", MODEL_TABLE_LIMIT)
    near = nearest(point_column(features), F.col("centres"))
    return joined.withColumn("_near", near).select(
        *[c for c in rows.columns], F.col("_near.cluster").alias("cluster"),
        F.col("_near.distance_sq").alias("distance_sq"))


def centres_array_by_batch(centres: DataFrame) -> DataFrame:
    """(batch_id, centres) with centres ordered by cluster."""
    return centres.groupBy("batch_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cluster", "center"))), lambda s: s["center"]
                    ).alias("centres"))


def drift(centres: DataFrame, seeds: list[list[float]]) -> DataFrame:
    """(batch_id, cluster, shift, added): distance moved and weight gained in each batch."""
    from pyspark.sql import Window
    w = Window.partitionBy("cluster").orderBy("batch_id")
    seed_col = F.element_at(centres_literal(seeds), F.col("cluster") + 1)
    prev_center = F.coalesce(F.lag("center").over(w), seed_col)
    prev_weight = F.coalesce(F.lag("weight").over(w), F.lit(0).cast("long"))
    moved = F.aggregate(F.zip_with("center", prev_center, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                        lambda s, v: s + v)
    return centres.select("batch_id", "cluster", F.sqrt(moved).alias("shift"),
                          (F.col("weight") - prev_weight).cast("long").alias("added"))


def weighted_pick(points: DataFrame, weight: Column, seed: int) -> list[float] | None:
    """One point drawn with probability proportional to ``weight`` (exponential-race sampling)."""
    keyed = points.select("p", weight.alias("_w")).where(F.col("_w") > 0).select(
        "p", (-F.log(F.rand(seed)) / F.col("_w")).alias("_key"))
    row = keyed.agg(F.min_by("p", "_key").alias("p")).first()
    return list(row["p"]) if row and row["p"] is not None else None


def kmeans_plus_plus(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """k-means++ seeding: each new centre drawn with probability proportional to squared distance."""
    first = weighted_pick(points, F.lit(1.0), seed)
    if first is None:
        return []
    centres = [first]
    while len(centres) < k:
        d2 = nearest(F.col("p"), centres_literal(centres))["distance_sq"]
        nxt = weighted_pick(points, d2, seed + len(centres))
        if nxt is None:
            break
        centres.append(nxt)
    return centres


def reseeding_kmeans(points_by_batch: DataFrame, batch_ids: list[int], k: int = 8, seed: int = 0,
                     reassignment_ratio: float = 0.01) -> list[tuple[int, int, int, list[float]]]:
    """Mini-batch k-means with random seeding and reseeding of starved centres.

    The first batch holding points seeds the centres by k-means++; each later batch applies one
    assign-and-average step, after which any centre whose weight is below ``reassignment_ratio``
    times the largest weight moves to a point of the batch drawn by squared distance.
    """
    rng = random.Random(seed)
    centres: list[list[float]] = []
    weights: list[int] = []
    out = []
    for b in batch_ids:
        batch = points_by_batch.where(F.col("batch_id") == F.lit(b))
        if len(centres) < k:
            centres = kmeans_plus_plus(batch, k, rng.randrange(1 << 30))
            weights = [0] * len(centres)
        if centres:
            dims = len(centres[0])
            centres, weights = apply_step(centres, weights, batch_cluster_sums(batch, centres, dims))
            top = max(weights) if weights else 0
            for j in range(len(centres)):
                if weights[j] < reassignment_ratio * top:
                    d2 = nearest(F.col("p"), centres_literal(centres))["distance_sq"]
                    pick = weighted_pick(batch, d2, rng.randrange(1 << 30))
                    if pick is not None:
                        centres[j] = pick
        out += [(int(b), j, int(weights[j]), list(centres[j])) for j in range(len(centres))]
    return out
