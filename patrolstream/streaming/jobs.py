"""Structured Streaming jobs over incident frames and incident rows.

Every job reads a stream (one micro-batch per stored batch), keeps its progress in a
checkpoint folder tied to one run, and writes through ``foreachBatch`` with outputs keyed by
batch or micro-batch so that a replayed micro-batch overwrites instead of appending twice.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.operators import features as feat_ops
from patrolstream.sources import frames as fr
from patrolstream.sources.store import path_exists

FRAME_SCHEMA = "frame_id bigint, batch_id bigint, received_at timestamp_ntz, payload string"
INCIDENT_SCHEMA = ("row_id bigint, batch_id bigint, received_at timestamp_ntz, occurred_at timestamp_ntz, "
                   "category string, description string, day_of_week string, district string, resolution string, "
                   "address string, x double, y double")
FEATURE_SCHEMA = ("row_id bigint, batch_id bigint, district_code int, x_scaled double, y_scaled double, hour int, "
                  "minute int, year int, label int")
RUN_LIMIT_SECONDS = 2000
PAYLOAD_BYTES_PER_TASK = 500_000


def run_available(query_builder, checkpoint: str, trigger: dict | None = None,
                  run_limit_s: float = RUN_LIMIT_SECONDS):
    """Process everything that is available, then stop; a failed batch raises its error.

    Without a trigger the stream runs until it has read all input, however long that takes. The run limit
    holds only for streams with a trigger of their own, which watch a live source for a set time.
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(**trigger).start()
    deadline = time.monotonic() + run_limit_s
    try:
        while query.isActive and time.monotonic() < deadline:
            status = query.status
            if not status["isDataAvailable"] and not status["isTriggerActive"] and query.lastProgress is not None \
                    and query.lastProgress.get("numInputRows", 0) == 0:
                break
            time.sleep(0.5)
        if failure := query.exception():
            raise failure
    finally:
        query.stop()
    return query


def text_lines(frames: DataFrame) -> DataFrame:
    """Raw received lines as they arrived: frame_id, batch_id and the payload text unchanged."""
    return frames.select("frame_id", "batch_id", F.col("payload").alias("value"))


def microbatch_report(micro_batch: DataFrame) -> DataFrame:
    """Per batch_id with a non-blank line: distinct non-blank frames, ingested records, rejects."""
    frames = fr.distinct_frames(micro_batch)
    lines = frames.where(fr.trimmed(F.col("payload")) != "").groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_lines"))
    records = fr.judged_records(frames).groupBy("batch_id").agg(
        F.count_if(F.col("reason").isNull()).alias("n_records"), F.count("reason").alias("n_rejects"))
    return lines.join(records, "batch_id", "left").select(
        "batch_id", "n_lines", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_records", "n_rejects")])


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's output under its epoch id; a replayed epoch replaces its own files."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={int(epoch_id)}")


def new_frames(micro_batch: DataFrame, epoch_id: int, seen_path: str) -> DataFrame:
    """The frames of a micro-batch that no earlier one had, however late they arrive; their numbers are noted for later ones."""
    frames = unseen_frames(micro_batch, epoch_id, seen_path)
    note_frames(micro_batch, epoch_id, seen_path)
    return frames


def unseen_frames(micro_batch: DataFrame, epoch_id: int, seen_path: str) -> DataFrame:
    """The frames of a micro-batch that ``note_frames`` has not noted for an earlier one.

    A resent frame keeps its batch_id, so only the frame numbers of the same batches are read.
    """
    spark = micro_batch.sparkSession
    sizes = micro_batch.groupBy("batch_id").agg(F.sum(F.octet_length("payload"))).collect()
    batches = [r[0] for r in sizes]
    tasks = -(-sum(r[1] or 0 for r in sizes) // PAYLOAD_BYTES_PER_TASK)
    frames = fr.distinct_frames(micro_batch).coalesce(max(1, tasks))
    if path_exists(spark, seen_path):
        seen = spark.read.schema("frame_id bigint, epoch bigint, batch_id bigint").parquet(seen_path).where(
            F.col("batch_id").isin(batches) & (F.col("epoch") < epoch_id))
        frames = frames.join(seen.select("frame_id", "batch_id"), ["frame_id", "batch_id"], "left_anti")
    return frames.select("frame_id", "batch_id", "received_at", "payload")


def note_frames(micro_batch: DataFrame, epoch_id: int, seen_path: str) -> None:
    """Note the frame numbers of a micro-batch under its own epoch, which a second attempt at it does not look at.

    Writing to ``seen_path`` itself would make Spark drop what it keeps in memory of frames compared with it.
    """
    micro_batch.select("frame_id", "batch_id").distinct().write.mode("overwrite").partitionBy("batch_id").parquet(
        f"{seen_path}/epoch={int(epoch_id)}")


def quarantine_counts(judged: DataFrame) -> DataFrame:
    """Rejects of each batch and reason, and the frames that they come from."""
    return judged.where(F.col("reason").isNotNull()).groupBy("batch_id", "reason").agg(
        F.count(F.lit(1)).alias("n_rejects"), F.count_distinct("frame_id").alias("n_frames"))


def ingest_micro_batch(incidents_path: str, quarantine_path: str, seen_path: str, report_path: str | None = None,
                       delimiter: str | None = None):
    """Decode the frames that no earlier micro-batch had; with a delimiter, each piece of a line by itself.

    Every output is written under the micro-batch's own number, so one that runs again replaces what it wrote.
    """
    def handle(micro_batch: DataFrame, epoch_id: int) -> None:
        frames = fr.each_piece(new_frames(micro_batch, epoch_id, seen_path), delimiter)
        judged = fr.judged_records(frames).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_epoch(fr.accepted(judged), incidents_path, epoch_id)
            write_epoch(fr.rejected(judged), quarantine_path, epoch_id)
            if report_path:
                write_epoch(quarantine_counts(judged), report_path, epoch_id)
        finally:
            judged.unpersist()
    return handle


def features_micro_batch(features_path: str, categories: DataFrame, districts: DataFrame):
    """Rows of one batch_id that arrive in two micro-batches are both kept, each scaled by its own bounds."""
    def handle(micro_batch: DataFrame, epoch_id: int) -> None:
        write_epoch(feat_ops.build_features(micro_batch, categories, districts), features_path, epoch_id)
    return handle


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all micro-batches wrote; an empty table if none wrote anything."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/epoch=*")
