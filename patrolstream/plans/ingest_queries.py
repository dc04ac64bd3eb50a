"""Jobs that turn raw incident frames into typed incident rows and a quarantine of bad input."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from patrolstream.session import fresh_workspace
from patrolstream.sources import frames as fr
from patrolstream.sources import tables

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "frame_id bigint, record_key string, reason string, raw string, batch_id bigint"
INCIDENT_TABLE_SCHEMA = ("row_id bigint, received_at timestamp_ntz, occurred_at timestamp_ntz, category string, "
                         "description string, day_of_week string, district string, resolution string, "
                         "address string, x double, y double, batch_id bigint")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.with_envelopes(fr.distinct_frames(tables.incident_frames(spark, data_dir)))


def split_frames(spark: SparkSession, data_dir: str, delimiter: str | None = None) -> DataFrame:
    """Payload pieces of every frame split on an optional literal delimiter."""
    return fr.split_pieces(fr.distinct_frames(tables.incident_frames(spark, data_dir)), delimiter)


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every valid envelope, with its key, position and field map."""
    return fr.decode_records(_parsed(spark, data_dir)).select(
        "frame_id", "batch_id", "record_key", "position", "fields")


def bind_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records with nine fields bound by sorted key order to typed incident columns."""
    return fr.bind_fields(fr.bindable(fr.decode_records(_parsed(spark, data_dir))))


def quarantine_bad_records(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every line or record that cannot become an incident row, with its reason; written and counted."""
    quarantine = fr.rejected(fr.judged_records(fr.distinct_frames(tables.incident_frames(spark, data_dir))))
    path = output_path or fresh_workspace(spark, "quarantine")
    quarantine.write.mode("overwrite").partitionBy("batch_id").parquet(path)
    written = spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(
        "frame_id", "batch_id", "record_key", "reason", "raw")
    for row in fr.reject_counts(written).orderBy("batch_id", "reason").collect():
        log.info("rejects batch=%s reason=%s n=%s", row["batch_id"], row["reason"], row["n"])
    return written


def ingest(frames: DataFrame, incidents_path: str, quarantine_path: str) -> DataFrame:
    """Decode frames once, write typed incidents and the quarantine (both by batch), report reject counts."""
    judged = fr.judged_records(fr.distinct_frames(frames)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fr.accepted(judged).write.mode("overwrite").partitionBy("batch_id").parquet(incidents_path)
        fr.rejected(judged).write.mode("overwrite").partitionBy("batch_id").parquet(quarantine_path)
    finally:
        judged.unpersist()
    spark = frames.sparkSession
    counts = fr.reject_counts(spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path))
    for row in counts.orderBy("batch_id", "reason").collect():
        log.info("rejects batch=%s reason=%s n=%s", row["batch_id"], row["reason"], row["n"])
    return spark.read.schema(INCIDENT_TABLE_SCHEMA).parquet(incidents_path).select("row_id", "batch_id", *[
        c for c in ("received_at",) + fr.INCIDENT_FIELDS])


def ingest_incident_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed incident table decoded from every raw frame, with bad input quarantined."""
    root = fresh_workspace(spark, "ingest")
    return ingest(tables.incident_frames(spark, data_dir), f"{root}/incidents", f"{root}/quarantine")
