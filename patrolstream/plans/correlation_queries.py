"""Correlation of incident features with the label, used to choose model inputs.

Label codes are arbitrary dictionary positions, so every correlation with them depends on
the coding; the jobs report it as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstream.operators import features as feat_ops
from patrolstream.operators import correlation as corr
from patrolstream.operators.association import cramers_v
from patrolstream.plans import common
from patrolstream.sources import tables

CANDIDATE_FEATURES = ["district_code", "weekday", "x_scaled", "y_scaled", "day", "month", "year", "hour", "minute",
                      "second"]
NAMED_COLUMNS = ["district", "day_of_week", "address"]
TIME_PARTS = ["year", "month", "day", "hour", "minute", "second"]
MATRIX_VARIABLES = corr.MODEL_FEATURES + ["label"]


def corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.pearson_with(common.feature_table(spark, data_dir), corr.MODEL_FEATURES)


def corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.spearman_with(common.feature_table(spark, data_dir), corr.MODEL_FEATURES)


def approx_corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation from values rounded to their leading digits: small rank tables at any input size."""
    return corr.approx_spearman_with(common.feature_table(spark, data_dir), corr.MODEL_FEATURES)


def rank_by_strength(df: DataFrame, col: str = "pearson") -> DataFrame:
    w = Window.orderBy(F.abs(F.col(col)).desc_nulls_last(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def select_by_correlation(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Features whose absolute Pearson correlation with the label reaches ``threshold``, ranked."""
    pearson = corr_pearson(spark, data_dir)
    kept = pearson.where(F.col("pearson").isNotNull() & (F.abs("pearson") >= F.lit(threshold)))
    return rank_by_strength(kept).select("feature", "pearson", "rank")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.pearson_matrix(common.feature_table(spark, data_dir), MATRIX_VARIABLES)


def correlation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman of ten candidate features with the label, ranked by |Pearson|."""
    rows = feat_ops.build_features(tables.incidents(spark, data_dir), tables.crime_categories(spark, data_dir),
                                   tables.police_districts(spark, data_dir),
                                   parts=("day", "month", "year", "hour", "minute", "second"), with_weekday=True)
    pearson = corr.pearson_with(rows, CANDIDATE_FEATURES)
    spearman = corr.spearman_with(rows, CANDIDATE_FEATURES).select("feature", "spearman")
    both = pearson.join(spearman, "feature")
    return rank_by_strength(both).select("feature", "n", "pearson", "spearman", "rank")


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each text and time column is tied to the category, to decide which columns to drop."""
    rows = common.with_label(common.records(spark, data_dir, ["category", "occurred_at", *NAMED_COLUMNS]), spark, data_dir)
    times = {part: getattr(F, part)("occurred_at") for part in TIME_PARTS}
    return cramers_v(rows.withColumns(times), NAMED_COLUMNS + TIME_PARTS)
