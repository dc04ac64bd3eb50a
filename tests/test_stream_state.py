"""Late, repeated and split deliveries, and batches that fail and are tried again."""

import pytest
from pyspark.sql import functions as F

from patrolstream.plans import cluster_queries
from patrolstream.sources import frames as fr
from patrolstream.sources import tables
from patrolstream.streaming import jobs
from patrolstream.streaming.trainer import ALL_MODELS, BatchTrainer


def trainer(spark, data_dir, root, models=ALL_MODELS):
    return BatchTrainer(spark, str(root), "r", tables.crime_categories(spark, data_dir),
                        tables.police_districts(spark, data_dir), models,
                        seeds=cluster_queries.seed_centres(spark, data_dir), preview_rows=0)


def saved(t, batch_id):
    return {m: sorted(map(str, t.store.load("r", m, batch_id).collect())) for m in t.models}


def test_retried_batch_counts_once(spark, sf0001, tmp_path, monkeypatch):
    first_two = tables.incidents(spark, sf0001).where("batch_id <= 1").cache()
    undisturbed, retried = trainer(spark, sf0001, tmp_path / "a"), trainer(spark, sf0001, tmp_path / "b")
    undisturbed.process_incidents(first_two)
    retried.process_incidents(first_two.where("batch_id = 0"))
    with monkeypatch.context() as patch:
        def fail(*args):
            raise OSError("the log cannot be written")
        patch.setattr(retried.metric_log, "write", fail)
        with pytest.raises(OSError):
            retried.process_incidents(first_two)
    retried.process_incidents(first_two)
    assert saved(retried, 1) == saved(undisturbed, 1)
    validation = {(r.model, r.batch_id): r.n_validation for r in retried.metrics().collect()}
    assert len(validation) == 8
    assert all(validation["kmeans", b] == validation["nb", b] > 0 for b in (0, 1))


def test_late_records_of_a_learnt_batch_are_kept_aside(spark, sf0001, tmp_path):
    batches = tables.incidents(spark, sf0001).where("batch_id <= 1").cache()
    nb = trainer(spark, sf0001, tmp_path, ("nb",))
    nb.process_incidents(batches.where("batch_id = 0 and row_id % 2 = 0"))
    before = saved(nb, 0)
    nb.process_incidents(batches.where("batch_id = 0 and row_id % 2 = 0"))
    nb.process_incidents(batches.where("batch_id = 1 or row_id % 2 = 1"))  # late rows of batch 0, then the next batch
    assert saved(nb, 0) == before and nb.store.committed_batches("r") == [0, 1]
    late = {r.row_id for r in spark.read.parquet(nb.late_records_path).collect()}
    assert late == {r.row_id for r in batches.where("batch_id = 0 and row_id % 2 = 1").collect()}


def test_late_frames_are_kept_and_resent_ones_dropped(spark, tmp_path):
    # Made-up frames: the third is hours late, the second arrives twice.
    record = ", ".join(f'"f{i}": "1"' for i in range(9))
    rows = {n: (n, n // 3, hour, f'{{"{n}": {{{record}}}}}') for n, hour in ((1, 9), (2, 10), (3, 2), (4, 11))}
    handle = jobs.ingest_micro_batch(*(str(tmp_path / p) for p in ("incidents", "quarantine", "seen")))
    for epoch, numbers in enumerate([(1, 2), (2, 4), (3, 2), (3, 2)]):
        frames = spark.createDataFrame([rows[n] for n in numbers], "frame_id long, batch_id long, hour int, payload string")
        received = F.make_timestamp_ntz(F.lit(2020), F.lit(1), F.lit(1), "hour", F.lit(0), F.lit(0))
        handle(frames.withColumn("received_at", received), min(epoch, 2))  # the last micro-batch is tried twice
    found = jobs.read_epochs(spark, str(tmp_path / "incidents"), jobs.INCIDENT_SCHEMA)
    assert sorted(r.row_id for r in found.collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("rest", [' {"2": {}}', ', {"2": {}}', '] {"2": {}}', " }"])
def test_text_after_an_envelope_is_quarantined(spark, rest):
    line = '{"1": {"f0": "a"}}'
    frames = spark.createDataFrame([(1, 0, line + rest), (2, 0, line)], "frame_id long, batch_id long, payload string")
    parsed = fr.with_envelopes(frames.withColumn("received_at", F.current_timestamp()))
    rejects = fr.rejects(parsed, fr.decode_records(parsed)).where(F.col("reason") == fr.REASON_INVALID_JSON)
    assert [(r.frame_id, r.raw) for r in rejects.collect()] == [(1, line + rest)]
