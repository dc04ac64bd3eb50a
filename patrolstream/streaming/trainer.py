"""Batch-by-batch training of the four incremental models with saved state and logs.

``BatchTrainer.process`` applies one batch of feature rows: it loads each model's latest
committed state below the batch (or starts fresh), updates the models, scores the batch's
holdout, writes every model's new state, the metric log and the centroid log, and finally the
batch's commit marker. The update works on a copy of the states, so a batch that fails and is tried
again starts from the committed ones. A committed batch that arrives again changes nothing: its model
state is already in use. If its records are others than before, they are late; they are kept in their own table, and the run goes on. ``foreach_batch`` adapts it to ``writeStream.foreachBatch``.
"""

from __future__ import annotations

import copy
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.functions import dictionaries
from patrolstream.operators import features as feat_ops
from patrolstream.operators import ordering
from patrolstream.operators import split as split_ops
from patrolstream.operators.small import local_table
from patrolstream.sources.store import ModelStore, PartitionedLog
from patrolstream.sources.tables import write_table
from patrolstream.streaming import models as mdl

log = logging.getLogger(__name__)

ROWS_PER_TASK = 25_000
ALL_MODELS = ("nb", "svm", "mlp", "kmeans")
METRIC_SCHEMA = ("run_id string, model string, batch_id bigint, n_complete bigint, n_train bigint, "
                 "n_validation bigint, n_correct bigint, accuracy double")
CENTROID_SCHEMA = "run_id string, model string, batch_id bigint, cluster int, weight bigint, center array<double>"


class BatchTrainer:
    def __init__(self, spark: SparkSession, root: str, run_id: str, categories: DataFrame, districts: DataFrame,
                 models=ALL_MODELS, anchors: DataFrame | None = None, seeds: list[list[float]] | None = None,
                 preview_rows: int = 20, reload: bool = False, skip_incomplete: bool = False, before_learning=None):
        """``reload`` reads the committed states before every batch instead of keeping them in memory.

        ``skip_incomplete`` leaves out batches in which no record is complete: they get no state and no log rows.
        ``before_learning(feats, batch_id, states)`` is called for each new batch just before the models learn it.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id
        # The dictionaries are small and fixed; collected once, they become literals in every batch.
        self.categories = dictionaries.collect_mapping(categories, "category", "category_code")
        self.districts = dictionaries.collect_mapping(districts, "district", "district_code")
        self.models = tuple(models)
        self.anchors = None if anchors is None else spark.createDataFrame(anchors.toArrow(), anchors.schema)
        self.n_anchors = 0 if self.anchors is None else self.anchors.count()
        self.seeds = seeds
        self.preview_rows = preview_rows
        self.reload = reload
        self.skip_incomplete = skip_incomplete
        self.before_learning = before_learning
        self.store = ModelStore(spark, f"{self.root}/models")
        self.metric_log = PartitionedLog(spark, f"{self.root}/metric_log")
        self.centroid_log = PartitionedLog(spark, f"{self.root}/centroid_log")
        self.late_records_path = f"{self.root}/late_records/run_id={run_id}"
        self._states: dict = {}
        self._state_batch: int | None = None

    def _fresh(self, name: str):
        if name == "nb":
            return mdl.NaiveBayesState()
        if name == "svm":
            return mdl.LinearSVMState()
        if name == "mlp":
            return mdl.PerceptronState()
        if self.seeds is None:
            raise ValueError("k-means needs seed centres")
        return mdl.KMeansState(self.seeds)

    def states_before(self, batch_id: int) -> dict:
        """Model states as committed before ``batch_id`` (fresh models when nothing is committed)."""
        last = self.store.latest_before(self.run_id, batch_id)
        if self._states and self._state_batch == last and not self.reload:
            return self._states
        states = {}
        for name in self.models:
            st = self._fresh(name)
            if last is not None:
                st.load(self.store.load(self.run_id, name, last))
            states[name] = st
        self._states, self._state_batch = states, last
        return states

    def featurise(self, incidents: DataFrame, bounds=None) -> DataFrame:
        """Feature rows with split flags for the batches in ``incidents`` (each scaled by its own bounds)."""
        return split_ops.with_split(feat_ops.build_features(incidents, self.categories, self.districts,
                                                            bounds=bounds))

    def process(self, feats: DataFrame, batch_id: int) -> dict | None:
        """Apply one batch of split feature rows; returns its metric rows, or None when skipped."""
        feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._process(feats, batch_id)
        finally:
            feats.unpersist()

    def _process(self, feats: DataFrame, batch_id: int) -> dict | None:
        counts = feats.agg(F.sum(F.when(F.col("complete"), 1).otherwise(0)).alias("complete"),
                           F.sum(F.when(F.col("complete") & ~F.col("is_validation"), 1).otherwise(0)).alias("train"),
                           F.sum(F.when(F.col("complete") & F.col("is_validation"), 1).otherwise(0)).alias("validation"),
                           F.count(F.lit(1)).alias("rows"),
                           F.sum(F.xxhash64("row_id").cast("decimal(20,0)")).alias("digest")).first()
        if not counts["rows"] or (self.skip_incomplete and not counts["complete"]):
            return None
        records = f"{counts['rows']} {counts['digest']}"
        if self.store.is_committed(self.run_id, batch_id):
            if self.store.committed_records(self.run_id, batch_id) not in ("", records):
                log.warning("batch %s of run %s is committed, but arrived again with other records; not learnt", batch_id, self.run_id)
                feats.drop("batch_id").write.mode("overwrite").parquet(
                    f"{self.late_records_path}/batch_id={batch_id}/records={records.replace(' ', '_')}")
            log.info("batch %s of run %s already committed; skipped", batch_id, self.run_id)
            return None
        states = copy.deepcopy(self.states_before(batch_id))
        if self.before_learning:
            self.before_learning(feats, batch_id, states)
        train = split_ops.training_rows(feats)
        validation = split_ops.validation_rows(feats)
        n_train = int(counts["train"] or 0)
        n_complete = int(counts["complete"] or 0)
        used = train.select("row_id", *ordering.ANCHOR_COLUMNS)
        n_anchor = 0
        if self.anchors is not None:
            # Anchor rows carry no record key; -label keeps their shard and order reproducible.
            anchor_rows = self.anchors.select((-F.col("label")).cast("long").alias("row_id"), *ordering.ANCHOR_COLUMNS)
            used = used.unionByName(anchor_rows)
            n_anchor = self.n_anchors
        def update(name: str) -> None:
            st = states[name]
            if name in ("kmeans", "nb"):
                st.update(train if name == "kmeans" else used)
            else:
                st.update(used, n_train + n_anchor, batch_id)

        def save(name: str) -> None:
            updated[name].result()
            self.store.save(self.run_id, name, batch_id, states[name].to_df(self.spark))

        def log_centres() -> None:
            updated["kmeans"].result()
            st = states["kmeans"]
            self.centroid_log.write(local_table(
                self.spark, [(self.run_id, "kmeans", batch_id, k, int(st.weights[k]), list(st.centres[k])) for k in range(len(st.centres))],
                CENTROID_SCHEMA).coalesce(1))

        # The models are independent given the batch: their updates run as concurrent Spark jobs, and each state is
        # written as soon as it is known. One pass over the holdout then scores all classifiers.
        with ThreadPoolExecutor(max_workers=2 * len(self.models) + 2) as pool:
            updated = {name: pool.submit(update, name) for name in self.models}
            written = [pool.submit(save, name) for name in self.models]
            if "kmeans" in states:
                written.append(pool.submit(log_centres))
            if self.preview_rows:
                written.append(pool.submit(self._preview, feats))
            for f in updated.values():
                f.result()
            n_validation = int(counts["validation"] or 0)
            classifiers = {name: st for name, st in states.items() if name != "kmeans"}
            right = mdl.count_right(classifiers, validation) if classifiers and n_validation else dict.fromkeys(classifiers, 0)
            metrics_rows = [
                (self.run_id, name, batch_id, n_complete, n_train + n_anchor, n_validation, right[name],
                 right[name] / n_validation if n_validation else None) if name in right
                else (self.run_id, name, batch_id, n_complete, n_train, n_validation, None, None) for name in self.models]
            self.metric_log.write(local_table(self.spark, metrics_rows, METRIC_SCHEMA).coalesce(1))
            for f in written:
                f.result()
        self.store.commit(self.run_id, batch_id, records)
        self._states, self._state_batch = states, batch_id
        return {r[1]: r for r in metrics_rows}

    def _preview(self, feats: DataFrame) -> None:
        for r in feats.drop("complete", "is_validation").orderBy("row_id").limit(self.preview_rows).collect():
            log.debug("preview %s", r)

    def metrics(self) -> DataFrame:
        """This run's metric log rows."""
        return self.metric_log.read(self.run_id)

    def batches_in(self, incidents: DataFrame) -> list:
        """The batches present in ``incidents``, in order, with their coordinate bounds and numbers of rows."""
        found = feat_ops.coordinate_bounds(incidents.select("batch_id", "x", "y"), also=[F.count(F.lit(1)).alias("n_rows")])
        return sorted(found.collect(), key=lambda r: r["batch_id"])

    def process_incidents(self, incidents: DataFrame, batches: list | None = None) -> None:
        """Apply every batch present in ``incidents``, in batch_id order; ``batches`` if ``batches_in`` was asked before."""
        for row in self.batches_in(incidents) if batches is None else batches:
            b = int(row["batch_id"])
            feats = self.featurise(incidents.where(F.col("batch_id") == F.lit(b)), {b: row})
            # A batch is read many times, so a small one should not lie in as many pieces as a shuffle makes.
            self.process(feats.coalesce(-(-row["n_rows"] // ROWS_PER_TASK)), b)

    def process_table(self, incidents: DataFrame) -> None:
        """Apply every batch of a stored table. It is first written by batch, so that a batch reads no rows but its own."""
        by_batch = write_table(incidents.select(*feat_ops.RECORD_COLUMNS), f"{self.root}/by_batch/{uuid.uuid4().hex}", ["batch_id"])
        self.process_incidents(by_batch)

    def foreach_batch(self, micro_batch: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` callback for a stream of incident rows (one or more batch ids per trigger)."""
        cached = micro_batch.select(*feat_ops.RECORD_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.process_incidents(cached)
        finally:
            cached.unpersist()
