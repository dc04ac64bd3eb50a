"""Streaming and stateful jobs: micro-batch ingestion, features and model training with saved
state, metric and centroid logs, restart and replay, and fresh runs."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.plans import bayes_queries, cluster_queries, common, model_queries
from patrolstream.session import fresh_workspace
from patrolstream.sources import frames as fr
from patrolstream.sources import tables
from patrolstream.sources.store import ModelStore, PartitionedLog
from patrolstream.streaming import jobs, live, replay, wear
from patrolstream.streaming.trainer import BatchTrainer


def _new_run() -> str:
    return "run-" + uuid.uuid4().hex[:12]


def _replay(spark: SparkSession, table: DataFrame, root: str, schema: str, handle, trigger: dict | None = None,
            run_limit_s: float = jobs.RUN_LIMIT_SECONDS) -> None:
    """Stream a stored table through ``handle``, one batch per trigger; what the folder's checkpoint has seen is not read again."""
    replay.announce(spark, root, replay.store_batches(table, root))
    jobs.run_available(replay.stream_batches(spark, root, schema, handle), f"{root}/checkpoint", trigger, run_limit_s)


def source_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incident lines received as a stream, one row per line, tagged with the micro-batch."""
    root = fresh_workspace(spark, "text_stream")
    _replay(spark, tables.incident_frames(spark, data_dir), root, jobs.FRAME_SCHEMA,
            lambda lines, epoch_id: jobs.write_epoch(jobs.text_lines(lines), f"{root}/lines", epoch_id))
    return jobs.read_epochs(spark, f"{root}/lines", "frame_id bigint, batch_id bigint, value string")


def stream_microbatches(spark: SparkSession, data_dir: str, interval: str = "2 seconds",
                        run_limit_s: float = jobs.RUN_LIMIT_SECONDS) -> DataFrame:
    """What each micro-batch received: lines, ingested records and rejects; empty batches skipped."""
    root = fresh_workspace(spark, "microbatches")
    _replay(spark, tables.incident_frames(spark, data_dir), root, jobs.FRAME_SCHEMA,
            lambda lines, epoch_id: jobs.write_epoch(jobs.microbatch_report(lines), f"{root}/report", epoch_id),
            {"processingTime": interval}, run_limit_s)
    return jobs.read_epochs(spark, f"{root}/report",
                            "batch_id bigint, n_lines bigint, n_records bigint, n_rejects bigint")


def ingest_stream(spark: SparkSession, frames: DataFrame, root: str, delimiter: str | None = None) -> DataFrame:
    """Ingest ``frames`` batch by batch into ``<root>/incidents``; rejects go to ``quarantine``, their counts to ``report``.

    Called again with the same root, it goes on with the table: frames that were read before are not ingested twice.
    """
    handler = jobs.ingest_micro_batch(f"{root}/incidents", f"{root}/quarantine", f"{root}/frames_seen", f"{root}/report", delimiter)
    _replay(spark, frames, root, jobs.FRAME_SCHEMA, handler)
    return jobs.read_epochs(spark, f"{root}/incidents", jobs.INCIDENT_SCHEMA)


def stream_ingest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames decoded into the incident table by a stream, each frame once however often it was sent."""
    return ingest_stream(spark, tables.incident_frames(spark, data_dir), fresh_workspace(spark, "stream_ingest"))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """What ``ingest_stream`` has rejected so far, by batch and reason; late frames add to the counts of their own batch."""
    report = jobs.read_epochs(spark, f"{root}/report", "batch_id bigint, reason string, n_rejects bigint, n_frames bigint")
    return report.groupBy("batch_id", "reason").agg(F.sum("n_rejects").alias("n_rejects"), F.sum("n_frames").alias("n_frames"))


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines and records of each batch by reason, as the ingestion stream reports them."""
    root = fresh_workspace(spark, "quarantine_counts")
    ingest_stream(spark, tables.incident_frames(spark, data_dir), root)
    return quarantine_report(spark, root)


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows featurised micro-batch by micro-batch, each scaled by its own bounds."""
    root = fresh_workspace(spark, "stream_features")
    handler = jobs.features_micro_batch(f"{root}/features", tables.crime_categories(spark, data_dir),
                                        tables.police_districts(spark, data_dir))
    _replay(spark, tables.incidents(spark, data_dir), root, jobs.INCIDENT_SCHEMA, handler)
    return jobs.read_epochs(spark, f"{root}/features", jobs.FEATURE_SCHEMA)


def _trainer(spark: SparkSession, data_dir: str, root: str, run_id: str, models, anchors: bool = False,
             preview_rows: int = 0) -> BatchTrainer:
    seeds = cluster_queries.seed_centres(spark, data_dir) if "kmeans" in models else None
    return BatchTrainer(spark, root, run_id, tables.crime_categories(spark, data_dir),
                        tables.police_districts(spark, data_dir), models,
                        tables.label_anchors(spark, data_dir) if anchors else None, seeds, preview_rows)


def _stream_incidents_through(spark: SparkSession, incidents: DataFrame, trainer: BatchTrainer, root: str) -> None:
    """Stream incident batches through the trainer. Each call is a delivery of its own; the run knows what it has learnt."""
    _replay(spark, incidents, f"{root}/deliveries/{uuid.uuid4().hex}", jobs.INCIDENT_SCHEMA, trainer.foreach_batch)


def stream_nb_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes updated by each arriving batch; the metric log of holdout accuracy per batch."""
    root = fresh_workspace(spark, "stream_nb")
    trainer = _trainer(spark, data_dir, root, _new_run(), ("nb",))
    _stream_incidents_through(spark, tables.incidents(spark, data_dir), trainer, root)
    return trainer.metrics().where((F.col("model") == "nb") & (F.col("n_validation") > 0)).select(
        "batch_id", "n_validation", "n_correct", "accuracy")


def stream_svm_accuracy(spark: SparkSession, data_dir: str, anchors: bool = False) -> DataFrame:
    """Linear SVM updated by each arriving batch; ``anchors`` adds the fixed rows of every label to each update."""
    root = fresh_workspace(spark, "stream_svm")
    trainer = _trainer(spark, data_dir, root, _new_run(), ("svm",), anchors)
    _stream_incidents_through(spark, tables.incidents(spark, data_dir), trainer, root)
    return trainer.metrics().where(F.col("n_validation") > 0).select("batch_id", "n_validation", "n_correct", "accuracy")


def stream_kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster centres refined by each arriving batch; the centroid log."""
    root = fresh_workspace(spark, "stream_kmeans")
    trainer = _trainer(spark, data_dir, root, _new_run(), ("kmeans",))
    _stream_incidents_through(spark, tables.incidents(spark, data_dir), trainer, root)
    return trainer.centroid_log.read(trainer.run_id).select("batch_id", "cluster", "weight", "center")


def stream_train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main streaming job: frames decoded per micro-batch, four models updated, logs and state written."""
    root = fresh_workspace(spark, "stream_train")
    run_id = _new_run()
    trainer = _trainer(spark, data_dir, root, run_id, ("nb", "svm", "mlp", "kmeans"), anchors=True,
                       preview_rows=20)

    def handle(micro_batch: DataFrame, epoch_id: int) -> None:
        seen_path = f"{root}/frames_seen"
        judged = fr.judged_records(jobs.unseen_frames(micro_batch, epoch_id, seen_path)).persist(StorageLevel.MEMORY_AND_DISK)

        def set_aside() -> None:
            jobs.write_epoch(fr.rejected(judged), f"{root}/quarantine", epoch_id)
            jobs.write_epoch(jobs.quarantine_counts(judged), f"{root}/report", epoch_id)

        try:
            # Notes and rejects do not concern the models, so they are written while the models learn.
            with ThreadPoolExecutor(max_workers=2) as pool:
                written = [pool.submit(jobs.note_frames, micro_batch, epoch_id, seen_path)]
                incidents = fr.accepted(judged)
                batches = trainer.batches_in(incidents)  # decodes all frames, which stay in memory from here on
                written.append(pool.submit(set_aside))
                trainer.process_incidents(incidents, batches)
                for w in written:
                    w.result()
        finally:
            judged.unpersist()

    _replay(spark, tables.incident_frames(spark, data_dir), root, jobs.FRAME_SCHEMA, handle)
    out = trainer.metrics().where(F.col("n_complete") > 0)
    return out.select("model", "batch_id", "n_train", "n_validation", "n_correct", "accuracy")


NB_STATE_COLUMNS = ["label", "n", "feature_sums"]


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes training that stops halfway; a new stream goes on from the last committed batch. Returns the final state."""
    root = fresh_workspace(spark, "stream_resume")
    run_id = _new_run()
    folders = replay.store_batches(tables.incidents(spark, data_dir), root)
    half = len(folders) // 2
    for part in (folders[:half], folders[half:]):
        replay.announce(spark, root, part)
        trainer = _trainer(spark, data_dir, root, run_id, ("nb",))
        if part:
            jobs.run_available(replay.stream_batches(spark, root, jobs.INCIDENT_SCHEMA, trainer.foreach_batch), f"{root}/checkpoint")
    return trainer.store.load(run_id, "nb", trainer.store.latest_before(run_id)).select(*NB_STATE_COLUMNS)


def continue_run(spark: SparkSession, data_dir: str, root: str, run_id: str, incidents: DataFrame) -> BatchTrainer:
    """Update all four models of a run with further incidents, from the states that it has saved.

    The run itself records what it has learnt, so batches that any earlier stream delivered change nothing.
    """
    trainer = _trainer(spark, data_dir, root, run_id, ("nb", "svm", "mlp", "kmeans"))
    _stream_incidents_through(spark, incidents, trainer, root)
    return trainer


def continue_finished_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A finished training run continued with a later delivery: each label's naive Bayes state, and its rows before."""
    root, run_id = fresh_workspace(spark, "continued_run"), _new_run()
    first = continue_run(spark, data_dir, root, run_id, tables.incidents(spark, data_dir))
    finished = first.store.latest_before(run_id)
    run = continue_run(spark, data_dir, root, run_id, tables.read_table(spark, data_dir, "later_incidents", tables.INCIDENT_COLUMNS))
    before = first.store.load(run_id, "nb", finished).select("label", F.col("n").alias("n_before"))
    return run.store.load(run_id, "nb", run.store.latest_before(run_id)).join(before, "label").select(
        "label", "n_before", "n", "feature_sums")


def predict_then_learn(spark: SparkSession, data_dir: str, root: str, finished: dict, last_batch: int | None,
                         later: DataFrame) -> wear.WearTest:
    """Save finished classifiers as a run of their own, then stream a later delivery: each batch is predicted, then learnt."""
    run_id = _new_run()
    trainer = _trainer(spark, data_dir, root, run_id, tuple(finished))
    trainer.skip_incomplete = True
    if last_batch is not None:
        for name, model in finished.items():
            trainer.store.save(run_id, name, last_batch, model.to_df(spark))
        trainer.store.commit(run_id, last_batch)
    trainer.before_learning = wear.WearTest(PartitionedLog(spark, f"{root}/predictions"), run_id, finished)
    _stream_incidents_through(spark, later, trainer, root)
    return trainer.before_learning


def test_then_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the finished classifiers are right on each batch of a later delivery, with and without learning the batches before."""
    finished = model_queries.final_models(spark, data_dir)
    last = tables.incidents(spark, data_dir, ["batch_id"]).agg(F.max("batch_id")).first()[0]
    later = tables.read_table(spark, data_dir, "later_incidents", tables.INCIDENT_COLUMNS)
    test = predict_then_learn(spark, data_dir, fresh_workspace(spark, "later_test"), finished, last, later)
    return test.counts(wear.usual_label(finished["nb"].n))


def train_live_stream(spark: SparkSession, data_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """All four models trained on a stream of bare text lines, in whatever portions they arrive.

    The stored payloads stand for the live lines; ``live.train_on_lines`` takes any other stream of lines.
    """
    root = fresh_workspace(spark, "live_training")
    tables.incident_frames(spark, data_dir).select(F.col("payload").alias("value")).write.parquet(f"{root}/lines")
    lines = spark.readStream.schema("value string").option("maxFilesPerTrigger", files_per_trigger).parquet(f"{root}/lines")
    trainer = _trainer(spark, data_dir, root, _new_run(), ("nb", "svm", "mlp", "kmeans"), anchors=True)
    trainer.skip_incomplete = True
    live.train_on_lines(lines, trainer, f"{root}/quarantine", f"{root}/checkpoint")
    return live.totals(trainer)


def start_fresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new run fed batch 0 that ignores an earlier run's saved state, leaving it readable.

    The earlier run's state is the naive Bayes state after every batch of the whole table,
    saved under its own run identifier.
    """
    root = fresh_workspace(spark, "fresh_run")
    incidents = tables.incidents(spark, data_dir)
    earlier = _trainer(spark, data_dir, root, _new_run(), ("nb",))
    history = bayes_queries.nb_update(spark, data_dir)
    saved = earlier.store.save_all(earlier.run_id, "nb", history)
    fresh = _trainer(spark, data_dir, root, _new_run(), ("nb",))
    first = saved[0] if saved else int(incidents.agg(F.min("batch_id")).first()[0] or 0)
    _stream_incidents_through(spark, incidents.where(F.col("batch_id") == first), fresh, root)
    if earlier.store.committed_batches(earlier.run_id) != saved:
        raise RuntimeError("an earlier run's state changed")
    return fresh.store.load(fresh.run_id, "nb", first).select(*NB_STATE_COLUMNS)


def model_save_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four models trained over every batch with state saved per batch; rows per saved version."""
    root = fresh_workspace(spark, "model_store")
    trainer = _trainer(spark, data_dir, root, _new_run(), ("nb", "svm", "mlp", "kmeans"))
    trainer.reload = True
    trainer.process_table(tables.incidents(spark, data_dir))
    trained = trainer.metrics().where(F.col("n_train") > 0).select("model", "batch_id").distinct()
    counts = None
    for model in trainer.models:
        c = trainer.store.versions(trainer.run_id, model).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n_state_rows")).select(F.lit(model).alias("model"), "batch_id", "n_state_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(trained, ["model", "batch_id"]).select("model", "batch_id", "n_state_rows")


def sink_metric_log(spark: SparkSession, data_dir: str, run_id: str = "metric-log-run") -> DataFrame:
    """Naive Bayes accuracy written to the metric log one batch at a time, with two batches rewritten."""
    root = fresh_workspace(spark, "metric_log")
    metric_log = PartitionedLog(spark, f"{root}/metric_log")
    rows = bayes_queries.nb_accuracy_by_batch(spark, data_dir).select(
        F.lit(run_id).alias("run_id"), F.lit("nb").alias("model"), "batch_id", "n_validation", "n_correct",
        "accuracy").orderBy("batch_id").collect()
    schema = "run_id string, model string, batch_id bigint, n_validation bigint, n_correct bigint, accuracy double"
    by_batch = {r["batch_id"]: r for r in rows}
    order = [r["batch_id"] for r in rows]
    after = [b for b in (3, 7) if b in by_batch]
    for b in order:
        metric_log.write(spark.createDataFrame([by_batch[b]], schema))
        if b == 10:
            for again in after:
                metric_log.write(spark.createDataFrame([by_batch[again]], schema))
    return metric_log.read(run_id).select("run_id", "model", "batch_id", "n_validation", "n_correct", "accuracy")


def sink_centroid_log(spark: SparkSession, data_dir: str, run_id: str = "centroid-log-run") -> DataFrame:
    """Centres after every batch written to the centroid log, one write per batch."""
    root = fresh_workspace(spark, "centroid_log")
    centroid_log = PartitionedLog(spark, f"{root}/centroid_log")
    centres = cluster_queries.kmeans_update(spark, data_dir).collect()
    schema = "run_id string, model string, batch_id bigint, cluster int, weight bigint, center array<double>"
    for b in sorted({r["batch_id"] for r in centres}):
        batch_rows = [(run_id, "kmeans", r["batch_id"], r["cluster"], r["weight"], list(r["center"]))
                      for r in centres if r["batch_id"] == b]
        centroid_log.write(spark.createDataFrame(batch_rows, schema))
    return centroid_log.read(run_id).select("run_id", "model", "batch_id", "cluster", "weight", "center")


MERGE_SCHEMA = "label int, n bigint, feature_sums array<double>, last_batch_id bigint"


def merge_batch(state: DataFrame | None, stats: DataFrame, batch_id: int) -> DataFrame:
    """Upsert one batch's per-label statistics into the state table keyed by label."""
    incoming = stats.select("label", F.col("n").alias("bn"), F.array("s0", "s1", "s2", "s3").alias("bs"))
    if state is None:
        return incoming.select("label", F.col("bn").alias("n"), F.col("bs").alias("feature_sums"),
                               F.lit(batch_id).cast("long").alias("last_batch_id"))
    merged = state.join(incoming, "label", "full_outer")
    has = F.col("bn").isNotNull()
    return merged.select(
        "label",
        (F.coalesce("n", F.lit(0)) + F.coalesce("bn", F.lit(0))).cast("long").alias("n"),
        F.when(~has, F.col("feature_sums")).when(F.col("feature_sums").isNull(), F.col("bs")).otherwise(
            F.zip_with("feature_sums", "bs", lambda a, b: a + b)).alias("feature_sums"),
        F.when(has, F.lit(batch_id)).otherwise(F.col("last_batch_id")).cast("long").alias("last_batch_id"))


def merge_nb_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch naive Bayes statistics upserted into one state table; applied batches recorded."""
    from patrolstream.operators import bayes
    from patrolstream.plans.learner_queries import training_table
    root = fresh_workspace(spark, "merge_nb")
    store = ModelStore(spark, root)
    run_id = "merge"
    train = training_table(spark, data_dir, bayes.NB_FEATURES)
    ids = [int(r[0]) for r in common.batch_ids(spark, data_dir).orderBy("batch_id").collect()]
    for b in ids + ids[:1]:
        if store.is_committed(run_id, b):
            continue
        rows = train.where(F.col("batch_id") == F.lit(b))
        stats = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                          *[F.sum(F.col("x")[j]).alias(f"s{j}") for j in range(4)])
        previous = store.load_latest(run_id, "nb", b)
        store.save(run_id, "nb", b, merge_batch(previous, stats, b))
        store.commit(run_id, b)
    final = store.load_latest(run_id, "nb")
    if final is None:
        return spark.createDataFrame([], MERGE_SCHEMA)
    return final.select("label", "n", "feature_sums", "last_batch_id")
