"""Replaying a stored table as a stream, one batch per trigger.

The table is written once, partitioned by batch, by as many tasks as Spark likes. What streams is a
small notice for each batch: a text file that names the batch's folder. The trigger that reads a notice
reads that folder with all its files in parallel. Announcing a folder again delivers its batch again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from patrolstream.sources.store import list_names, write_text


def store_batches(df: DataFrame, root: str) -> list[str]:
    """Write ``df`` once, partitioned by batch_id, below ``root``; returns the batches' folders in order of batch_id."""
    table = f"{root.rstrip('/')}/delivery-{uuid.uuid4().hex}"
    df.write.partitionBy("batch_id").parquet(table)
    ids = sorted(int(n.partition("=")[2]) for n in list_names(df.sparkSession, table) if n.startswith("batch_id="))
    return [f"{table}/batch_id={b}" for b in ids]


def announce(spark: SparkSession, root: str, folders: list[str]) -> None:
    """Add a notice for each folder; streams read notices in this order."""
    notices = f"{root.rstrip('/')}/notices"
    first = len(list_names(spark, notices))
    now = int(time.time() * 1000)
    for i, folder in enumerate(folders):
        # Streams read the oldest files first, so files written at the same time need different times.
        write_text(spark, f"{notices}/{first + i:09d}", folder, modified_ms=now - len(folders) + i)


def read_batch(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """One stored batch, with the columns of ``schema`` in order."""
    names = [c.split()[0] for c in schema.split(", ")]
    stored = spark.read.schema(", ".join(c for c in schema.split(", ") if not c.startswith("batch_id "))).parquet(folder)
    return stored.withColumn("batch_id", F.lit(int(folder.rpartition("=")[2])).cast("long")).select(*names)


def stream_batches(spark: SparkSession, root: str, schema: str, handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A stream that calls ``handle(batch, epoch_id)`` for each announced batch, one per trigger."""
    def on_notice(notices: DataFrame, epoch_id: int) -> None:
        session = notices.sparkSession
        batches = [read_batch(session, r.value, schema) for r in notices.collect()]
        if batches:
            handle(reduce(DataFrame.unionByName, batches), epoch_id)

    notices = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{root.rstrip('/')}/notices")
    return notices.writeStream.foreachBatch(on_notice)
