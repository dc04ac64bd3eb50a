"""Readers for the landed incident tables and their small reference tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data folder. Readers
select only the columns a job needs, so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_COLUMNS = (
    "row_id", "batch_id", "received_at", "occurred_at", "category", "description",
    "day_of_week", "district", "resolution", "address", "x", "y",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | tuple[str, ...] | None = None
               ) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def incidents(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Landed incident records; a record delivered twice appears as two identical rows."""
    return read_table(spark, data_dir, "incidents", columns)


def incident_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of the incident stream (frame_id, batch_id, received_at, payload)."""
    return read_table(spark, data_dir, "incident_frames", ["frame_id", "batch_id", "received_at", "payload"])


def unlabeled_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unlabeled_incidents",
                      ["row_id", "occurred_at", "day_of_week", "district", "address", "x", "y"])


def accuracy_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accuracy_logs", ["path", "written_at", "content"])


def crime_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label dictionary: category name to code 1..39."""
    return read_table(spark, data_dir, "crime_categories", ["category_code", "category"])


def police_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """District dictionary: district name to code 1..10."""
    return read_table(spark, data_dir, "police_districts", ["district_code", "district"])


def label_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_anchors",
                      ["district_code", "x_scaled", "y_scaled", "hour", "minute", "year", "label"])


def kmeans_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kmeans_seeds", ["cluster", "center"])


def mlp_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mlp_grid",
                      ["config_id", "hidden_layers", "activation", "solver", "alpha", "learning_rate"])


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and return it read back, columns in the same order.

    The schema is given on reading, so an empty result reads back as an empty table.
    """
    from pyspark.sql.types import StructType
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    fields = [f for f in df.schema.fields if f.name not in partition_by] + [
        df.schema[c] for c in partition_by]
    return df.sparkSession.read.schema(StructType(fields)).parquet(path).select(*df.columns)
