"""Shared loading steps of the incident queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patrolstream.operators import features as feat_ops
from patrolstream.operators import split as split_ops
from patrolstream.sources import tables


def feature_table(spark: SparkSession, data_dir: str, with_hash: bool = False) -> DataFrame:
    """Feature rows of the landed incidents, one per distinct row_id."""
    return feat_ops.build_features(tables.incidents(spark, data_dir), tables.crime_categories(spark, data_dir),
                                   tables.police_districts(spark, data_dir), with_hash=with_hash)


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with ``complete`` and ``is_validation`` flags."""
    return split_ops.with_split(feature_table(spark, data_dir))


def batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct batch ids present in the landed incidents."""
    return tables.incidents(spark, data_dir, ["batch_id"]).distinct()


def label_codes(spark: SparkSession, data_dir: str) -> list[int]:
    """All label codes of the category dictionary, ascending (a fixed, small list)."""
    rows = tables.crime_categories(spark, data_dir).select("category_code").orderBy("category_code").collect()
    return [int(r[0]) for r in rows]


def records(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct incident records with the requested columns."""
    cols = ["row_id"] + [c for c in columns if c != "row_id"]
    return feat_ops.dedupe_records(tables.incidents(spark, data_dir, cols))


def with_label(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    from patrolstream.functions.dictionaries import encode_category
    return encode_category(df, tables.crime_categories(spark, data_dir))
