"""Incremental k-means over the incident batches: centres, assignments, drift and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.operators import kmeans as km
from patrolstream.operators import split as split_ops
from patrolstream.plans import common
from patrolstream.session import fresh_workspace
from patrolstream.sources import tables


def seed_centres(spark: SparkSession, data_dir: str) -> list[list[float]]:
    rows = tables.kmeans_seeds(spark, data_dir).orderBy("cluster").collect()
    return [list(map(float, r["center"])) for r in rows]


def batch_id_list(spark: SparkSession, data_dir: str) -> list[int]:
    return [int(r[0]) for r in common.batch_ids(spark, data_dir).orderBy("batch_id").collect()]


def training_points(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Training points (batch_id, p) written partitioned by batch_id and read back."""
    train = split_ops.training_rows(common.split_table(spark, data_dir))
    target = path or fresh_workspace(spark, "kmeans_points")
    return tables.write_table(train.select("batch_id", km.point_column().alias("p")), target, ["batch_id"])


def centres_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = seed_centres(spark, data_dir)
    rows = km.incremental_kmeans(training_points(spark, data_dir), batch_id_list(spark, data_dir), seeds)
    return spark.createDataFrame(rows, km.CENTRES_SCHEMA)


def kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight centres after every batch, starting from the seed centres with weight 0; saved by batch."""
    return tables.write_table(centres_by_batch(spark, data_dir), fresh_workspace(spark, "kmeans_state"),
                              ["batch_id"])


def assign_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's validation rows assigned to the centres just updated on that batch."""
    centres = km.centres_array_by_batch(centres_by_batch(spark, data_dir))
    rows = split_ops.validation_rows(common.split_table(spark, data_dir)).select(
        "batch_id", "row_id", *km.KMEANS_FEATURES)
    return km.assign(rows, centres).select("batch_id", "row_id", "cluster", "distance_sq")


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return km.drift(centres_by_batch(spark, data_dir), seed_centres(spark, data_dir))


def cluster_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels held by each final cluster, over every complete record of all batches."""
    from pyspark.sql import Window
    centres = centres_by_batch(spark, data_dir)
    last = centres.agg(F.max("batch_id")).first()[0]
    final = [list(r["center"]) for r in centres.where(F.col("batch_id") == last).orderBy("cluster").collect()]
    complete = common.split_table(spark, data_dir).where(F.col("complete"))
    near = km.nearest(km.point_column(), km.centres_literal(final))
    counts = complete.select(near["cluster"].alias("cluster"), "label").groupBy("cluster", "label").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("cluster", "label", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("cluster"))).alias("share"))


def kmeans_update_reseeding(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mini-batch k-means with k-means++ seeding on the first batch and reseeding of starved centres."""
    rows = km.reseeding_kmeans(training_points(spark, data_dir), batch_id_list(spark, data_dir), k=8, seed=seed)
    return spark.createDataFrame(rows, km.CENTRES_SCHEMA)
