"""Record-level jobs over the landed incidents: deduplication, encodings, date parts,
scaling, vectors, the feature table, data-quality counts and orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstream.functions import dictionaries
from patrolstream.functions.dates import date_part_columns
from patrolstream.functions.vectors import add_hashed_vector, assemble, unpack
from patrolstream.operators import features as feat_ops
from patrolstream.operators import cleaning, drift, ordering
from patrolstream.operators import split as split_ops
from patrolstream.plans import common
from patrolstream.session import fresh_workspace
from patrolstream.sources import tables


def dedupe_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered record, columns unchanged."""
    return common.records(spark, data_dir, list(tables.INCIDENT_COLUMNS))


def clean_incidents(spark: SparkSession, data_dir: str, box: tuple[float, float, float, float] = cleaning.CITY,
                    output_path: str | None = None) -> DataFrame:
    """Incidents with misspelt names and impossible places repaired, written in the layout of the landed table.

    Beside the table (``incidents``), ``repairs`` counts what was repaired, by batch and column. Cleaning the result again
    changes nothing.
    """
    root = output_path or fresh_workspace(spark, "clean_incidents")
    cleaned = cleaning.clean_records(tables.incidents(spark, data_dir, tables.INCIDENT_COLUMNS),
                                     tables.crime_categories(spark, data_dir), tables.police_districts(spark, data_dir), box)
    tables.write_table(cleaning.repair_report(cleaned), f"{root}/repairs")
    return tables.write_table(cleaned.select(*tables.INCIDENT_COLUMNS), f"{root}/incidents")


def encode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = common.records(spark, data_dir, ["category"])
    return dictionaries.encode_category(recs, tables.crime_categories(spark, data_dir)).select(
        "row_id", "category", "label")


def encode_district(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = common.records(spark, data_dir, ["district"])
    return dictionaries.encode_district(recs, tables.police_districts(spark, data_dir)).select(
        "row_id", "district", "district_code")


def encode_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = common.records(spark, data_dir, ["day_of_week", "occurred_at"])
    return recs.select("row_id", "day_of_week",
                       dictionaries.weekday_name_code(F.col("day_of_week")).alias("reported_code"),
                       dictionaries.weekday_code(F.col("occurred_at")).alias("weekday_code"))


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    cats = tables.crime_categories(spark, data_dir)
    labelled = dictionaries.encode_category(common.records(spark, data_dir, ["category"]), cats)
    return dictionaries.decode_label(labelled, cats).select("row_id", "label", "category_name")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = common.records(spark, data_dir, ["occurred_at"])
    return recs.select("row_id", *date_part_columns(F.col("occurred_at")))


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = common.records(spark, data_dir, ["batch_id", "x", "y"])
    return recs.select("row_id", "batch_id", assemble("x", "y").alias("xy"))


def _scaled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.incidents(spark, data_dir, ["row_id", "batch_id", "x", "y"])
    bounds = feat_ops.coordinate_bounds(raw.select("batch_id", "x", "y"))
    return feat_ops.scale_by_batch(feat_ops.dedupe_records(raw), bounds)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates rescaled to [0, 1] by the bounds of each record's own batch."""
    return _scaled_records(spark, data_dir).select("row_id", "batch_id", "x_scaled", "y_scaled")


def batch_scale_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: distinct records and the coordinate bounds used for scaling."""
    raw = tables.incidents(spark, data_dir, ["row_id", "batch_id", "x", "y"])
    bounds = feat_ops.coordinate_bounds(raw.select("batch_id", "x", "y"))
    counts = raw.select("row_id", "batch_id").distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(bounds, "batch_id").select("batch_id", "n", "x_min", "x_max", "y_min", "y_max")


def unpack_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = _scaled_records(spark, data_dir).select("row_id", assemble("x_scaled", "y_scaled").alias("v"))
    return scaled.select("row_id", *unpack(F.col("v"), ["x_scaled", "y_scaled"]))


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse hashed vector of the six numeric features: (size, indices, values)."""
    feats = common.feature_table(spark, data_dir)
    return add_hashed_vector(feats, feat_ops.HASHED_COLUMNS).select("row_id", "size", "indices", "values")


def write_feature_table(feats: DataFrame, path: str) -> DataFrame:
    """Write a feature table partitioned by batch_id and return it read back."""
    return tables.write_table(feats, path, ["batch_id"]).select(*feat_ops.FEATURE_COLUMNS)


def build_feature_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The per-batch feature table the learners read, written partitioned by batch_id."""
    path = output_path or fresh_workspace(spark, "feature_table")
    return write_feature_table(common.feature_table(spark, data_dir), path)


def prepare_features(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """Full feature preparation of one batch alone (default: the earliest batch), with the hashed vector."""
    inc = tables.incidents(spark, data_dir)
    if batch is None:
        batch = inc.agg(F.min("batch_id")).first()[0]
    one = inc.where(F.col("batch_id") == F.lit(batch))
    feats = feat_ops.build_features(one, tables.crime_categories(spark, data_dir),
                                    tables.police_districts(spark, data_dir), with_hash=True)
    return feats


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.project_features(common.feature_table(spark, data_dir))


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, how many records cannot be used for training, by reason."""
    raw = tables.incidents(spark, data_dir, ["row_id", "batch_id", "occurred_at", "category", "district", "x", "y"])
    bounds = feat_ops.coordinate_bounds(raw.select("batch_id", "x", "y"))
    recs = feat_ops.scale_by_batch(feat_ops.dedupe_records(raw), bounds)
    recs = feat_ops.encode_names(recs, tables.crime_categories(spark, data_dir),
                                 tables.police_districts(spark, data_dir))
    recs = recs.withColumn("hour", F.hour("occurred_at"))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    bad_xy = (F.col("x_scaled").isNull() | F.isnan("x_scaled") | F.col("y_scaled").isNull() | F.isnan("y_scaled"))
    return recs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("category").isNull()).alias("null_category"),
        count_if(F.col("category").isNotNull() & F.col("label").isNull()).alias("unknown_category"),
        count_if(F.col("district").isNull()).alias("null_district"),
        count_if(F.col("district").isNotNull() & F.col("district_code").isNull()).alias("unknown_district"),
        count_if(bad_xy).alias("bad_xy"),
        count_if(F.col("occurred_at").isNull()).alias("null_time"),
        count_if(split_ops.is_complete()).alias("complete"))


def class_distribution_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per label (null included) in each batch, each label's share and the majority label."""
    labelled = common.with_label(common.records(spark, data_dir, ["batch_id", "category"]), spark, data_dir)
    counts = labelled.groupBy("batch_id", "label").agg(F.count(F.lit(1)).alias("n"))
    batch_w = Window.partitionBy("batch_id")
    rank_w = Window.partitionBy("batch_id").orderBy(F.col("label").isNull().asc(), F.col("n").desc(),
                                                    F.col("label").asc())
    return counts.select(
        "batch_id", "label", "n", (F.col("n") / F.sum("n").over(batch_w)).alias("share"),
        (F.col("label").isNotNull() & (F.row_number().over(rank_w) == 1)).alias("is_majority"))


def feature_drift_by_batch(spark: SparkSession, data_dir: str, limit: float = 0.1) -> DataFrame:
    """How far each batch's coordinate bounds and label mix move from the batch before; ``flagged`` if scaling shifts too far."""
    bounds = feat_ops.coordinate_bounds(tables.incidents(spark, data_dir, ["batch_id", "x", "y"]))
    return drift.batch_drift(bounds, class_distribution_by_batch(spark, data_dir), limit)


def arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = common.records(spark, data_dir, ["batch_id", "received_at"])
    return ordering.arrival_order(recs)


def first_row_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = common.records(spark, data_dir, ["batch_id", "received_at", "category"])
    return ordering.first_row_per_label(common.with_label(recs, spark, data_dir))


def sort_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.sort_by_label(common.feature_table(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    feats = common.feature_table(spark, data_dir)
    return ordering.preview(feats, n).select("batch_id", "row_id", "district_code", "x_scaled", "y_scaled",
                                             "hour", "minute", "year", "label")


def extract_label_anchors(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """First-arriving (smallest row_id) feature row of each label, written in the anchor layout."""
    anchors = ordering.extract_anchors(common.feature_table(spark, data_dir))
    path = output_path or fresh_workspace(spark, "label_anchors")
    return tables.write_table(anchors.coalesce(1), path).orderBy("label")


def append_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch's complete training rows plus all anchor rows."""
    train = split_ops.training_rows(common.split_table(spark, data_dir))
    return ordering.append_anchors(train, tables.label_anchors(spark, data_dir)).select(
        "batch_id", "row_id", "is_anchor", "district_code", "x_scaled", "y_scaled", "hour", "minute", "year",
        "label")
