"""Training on a live stream of text lines that carry no frame or batch numbers.

The lines of one trigger form a batch, whatever they are. Every record is known by its key: the stream's own
state remembers the keys seen so far, so a record that comes again in any later trigger is not learnt twice. A
rejected line or record is known by its text in the same way and quarantined once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.sources import frames as fr
from patrolstream.streaming import jobs
from patrolstream.streaming.trainer import BatchTrainer

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines received from a TCP endpoint. A socket cannot send lines again, so lines in flight are lost if the job stops."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def new_records(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Judged records of a stream of lines (``value``), each key and each rejected text once for the whole stream."""
    # A file or socket gives all its lines to one task, and decoding them is most of the work, so they are dealt out first.
    dealt = lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    received = dealt.select(F.lit(None).cast("long").alias("frame_id"), F.current_timestamp().cast("timestamp_ntz").alias("received_at"),
                            F.col("value").alias("payload"))
    judged = fr.judged_records(fr.each_piece(received, delimiter))
    known_by = F.when(F.col("reason").isNull(), F.col("record_key").cast("long").cast("string")).otherwise(
        F.concat_ws(" ", "reason", F.sha2(F.to_json(F.struct("record_key", "raw")), 256)))
    return judged.withColumn("known_by", known_by).dropDuplicates(["known_by"]).drop("known_by")


def train_on_lines(lines: DataFrame, trainer: BatchTrainer, quarantine_path: str, checkpoint: str,
                   trigger: dict | None = None, run_limit_s: float = jobs.RUN_LIMIT_SECONDS, delimiter: str | None = None) -> None:
    """Update the trainer's models with every trigger's new records; triggers without complete records are skipped.

    ``trigger`` as for ``writeStream.trigger``; without one, everything that is available is read. A failed batch ends the run
    with its error, and a new run with the same checkpoint goes on with that batch.
    """
    def handle(judged: DataFrame, epoch_id: int) -> None:
        judged = judged.withColumn("batch_id", F.lit(epoch_id).cast("long")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            jobs.write_epoch(fr.rejected(judged), quarantine_path, epoch_id)
            trainer.process_incidents(fr.accepted(judged))
        finally:
            judged.unpersist()

    # The keys of a long run do not fit in memory, so this stream keeps its state on disk.
    conf, name = lines.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    conf.set(name, STATE_STORE)
    try:
        jobs.run_available(new_records(lines, delimiter).writeStream.foreachBatch(handle), checkpoint, trigger, run_limit_s)
    finally:
        conf.set(name, before)


def totals(trainer: BatchTrainer) -> DataFrame:
    """Rows learnt and predicted by each model over the whole run: model, n_train, n_validation, n_correct, accuracy."""
    models = trainer.spark.createDataFrame([(m,) for m in trainer.models], "model string")
    if trainer.metric_log.exists():
        log = trainer.metrics().groupBy("model").agg(
            F.sum(F.col("n_complete") - F.col("n_validation")).alias("n_train"), F.sum("n_validation").alias("n_validation"),
            F.sum("n_correct").alias("n_correct"))
    else:
        log = trainer.spark.createDataFrame([], "model string, n_train long, n_validation long, n_correct long")
    is_classifier = F.col("model") != "kmeans"
    return models.join(log, "model", "left").select(
        "model", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_validation", F.lit(0)).alias("n_validation"),
        F.when(is_classifier, F.coalesce("n_correct", F.lit(0))).alias("n_correct"),
        F.when(is_classifier, F.try_divide("n_correct", "n_validation")).alias("accuracy"))
