"""Model state and metric logs stored as partitioned Parquet tables.

State: every model's state after every batch is one version,
``<root>/state/run_id=<run>/model=<model>/batch_id=<b>/``. A version counts only once its commit
marker exists (``<root>/commits/run_id=<run>/batch_id=<b>``), written after all of the batch's
state and metrics. Readers take the latest committed version below the batch they are about
to apply, so a replayed or half-written batch never contributes twice.

Logs: metric and centroid logs are Parquet tables partitioned by run, model and batch and
written with dynamic partition overwrite, so rewriting a batch replaces its rows and leaves
every other run, model and batch as it was.

File-system calls (markers, listings) go through the Hadoop FileSystem of the session, so the
same code works on any storage the cluster mounts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str, modified_ms: int | None = None) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode()))
    out.close()
    if modified_ms is not None:
        fs.setTimes(jpath, modified_ms, -1)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def _part_values(names: list[str], key: str) -> list[str]:
    pattern = re.compile(rf"^{key}=(.*)$")
    return [m.group(1) for n in names if (m := pattern.match(n))]


class ModelStore:
    """Versioned model state per run, model and batch, with commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, run_id: str, model: str, batch_id: int) -> str:
        return f"{self.root}/state/run_id={run_id}/model={model}/batch_id={int(batch_id)}"

    def marker_path(self, run_id: str, batch_id: int) -> str:
        return f"{self.root}/commits/run_id={run_id}/batch_id={int(batch_id)}"

    def committed_batches(self, run_id: str) -> list[int]:
        names = list_names(self.spark, f"{self.root}/commits/run_id={run_id}")
        return sorted(int(v) for v in _part_values(names, "batch_id"))

    def is_committed(self, run_id: str, batch_id: int) -> bool:
        return path_exists(self.spark, self.marker_path(run_id, batch_id))

    def save(self, run_id: str, model: str, batch_id: int, state: DataFrame) -> None:
        """Write (or replace) one state version; it becomes visible at ``commit``."""
        state.coalesce(1).write.mode("overwrite").parquet(self.version_path(run_id, model, batch_id))

    def save_all(self, run_id: str, model: str, states: DataFrame) -> list[int]:
        """Write the versions of many batches at once (``states`` has a batch_id column) and commit them."""
        path = f"{self.root}/state/run_id={run_id}/model={model}"
        states.write.mode("overwrite").partitionBy("batch_id").parquet(path)
        ids = sorted(int(r[0]) for r in states.select("batch_id").distinct().collect())
        for b in ids:
            self.commit(run_id, b)
        return ids

    def commit(self, run_id: str, batch_id: int, records: str = "") -> None:
        """Make the batch's versions visible; ``records`` identifies the records they were learnt from."""
        write_text(self.spark, self.marker_path(run_id, batch_id), records)

    def committed_records(self, run_id: str, batch_id: int) -> str:
        return read_text(self.spark, self.marker_path(run_id, batch_id))

    def latest_before(self, run_id: str, batch_id: int | None = None) -> int | None:
        """The latest committed batch id below ``batch_id`` (any, when None)."""
        done = [b for b in self.committed_batches(run_id) if batch_id is None or b < batch_id]
        return done[-1] if done else None

    def load(self, run_id: str, model: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(run_id, model, batch_id))

    def load_latest(self, run_id: str, model: str, before: int | None = None) -> DataFrame | None:
        b = self.latest_before(run_id, before)
        return None if b is None else self.load(run_id, model, b)

    def versions(self, run_id: str, model: str) -> DataFrame:
        """All committed versions of a model: the state rows with their batch_id."""
        done = self.committed_batches(run_id)
        path = f"{self.root}/state/run_id={run_id}/model={model}"
        df = self.spark.read.option("basePath", path).parquet(path)
        return df.where(F.col("batch_id").isin(done)).withColumn("batch_id", F.col("batch_id").cast("long"))


class PartitionedLog:
    """A Parquet log partitioned by run, model and batch; rewriting a batch replaces it."""

    PARTITIONS = ("run_id", "model", "batch_id")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.PARTITIONS).parquet(self.path))

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self, run_id: str | None = None) -> DataFrame:
        """The log with its partition columns in their own types, which folder names do not tell."""
        types = {"run_id": StringType(), "model": StringType(), "batch_id": LongType()}
        found = self.spark.read.parquet(self.path).schema
        schema = StructType([StructField(f.name, types.get(f.name, f.dataType)) for f in found])
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.where(F.col("run_id") == run_id) if run_id is not None else df
