"""Live lines, later deliveries, repeated frames and delimited lines, compared with plain counts."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patrolstream.operators import features as feat_ops
from patrolstream.operators import split as split_ops
from patrolstream.plans import cluster_queries, ingest_queries, learner_queries, stream_queries
from patrolstream.sources import frames as fr
from patrolstream.sources import tables
from patrolstream.streaming import jobs, live, replay
from patrolstream.streaming.trainer import BatchTrainer
from tests.oracle import rows


def trainer(spark, data_dir, root, models=("nb", "kmeans")):
    return BatchTrainer(spark, str(root), "live", tables.crime_categories(spark, data_dir), tables.police_districts(spark, data_dir),
                        models, tables.label_anchors(spark, data_dir), cluster_queries.seed_centres(spark, data_dir), 0,
                        skip_incomplete=True)


def train(spark, data_dir, root, portions, **settings):
    """Train on portions of lines, one per trigger; the stream stops and starts again after the first."""
    t = trainer(spark, data_dir, root / "run")
    for i, portion in enumerate(portions):
        spark.createDataFrame([(line,) for line in portion], "value string").coalesce(1).write.mode("append").parquet(str(root / "lines"))
        if i in (0, len(portions) - 1):
            lines = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(str(root / "lines"))
            live.train_on_lines(lines, t, str(root / "rejects"), str(root / "checkpoint"), **settings)
    return {r.model: r for r in live.totals(t).collect()}, spark.read.parquet(str(root / "rejects")).collect()


def test_totals_do_not_depend_on_triggers(spark, sf0001, tmp_path):
    lines = [r.payload for r in tables.incident_frames(spark, sf0001).where("batch_id < 12").orderBy("frame_id").collect()]
    lines += ["not json", '{"x1": {}}', "  "]  # made-up lines that have to be rejected or skipped
    once, rejects = train(spark, sf0001, tmp_path / "once", [lines])
    half = len(lines) // 2
    # Lines of the first portion come again in the third.
    often, rejects_often = train(spark, sf0001, tmp_path / "often", [lines[:half], lines[half:], lines[:half][::-1]])

    frames = spark.createDataFrame([(i, 0, line) for i, line in enumerate(lines)], "frame_id long, batch_id long, payload string")
    records = fr.accepted(fr.judged_records(frames.withColumn("received_at", F.lit(None).cast("timestamp_ntz")))).dropDuplicates(["row_id"])
    split = split_ops.with_split(feat_ops.build_features(records, tables.crime_categories(spark, sf0001), tables.police_districts(spark, sf0001)))
    expected = split_ops.training_rows(split).count(), split_ops.validation_rows(split).count()
    for result in (once, often):
        assert set(result) == {"nb", "kmeans"}
        assert all((r.n_train, r.n_validation) == expected for r in result.values())
        assert result["kmeans"].n_correct is None and result["nb"].accuracy == result["nb"].n_correct / result["nb"].n_validation
    assert Counter(r.reason for r in rejects) == Counter(r.reason for r in rejects_often)
    assert {"not json", "{}"} <= {r.raw for r in rejects}


def test_failing_trigger_fails_the_run(spark, sf0001, tmp_path, monkeypatch):
    def fail(*args):
        raise OSError("the model cannot be saved")
    monkeypatch.setattr(BatchTrainer, "process_incidents", fail)
    with pytest.raises(Exception, match="cannot be saved"):
        train(spark, sf0001, tmp_path, [["{}"]])


def test_nothing_to_learn_gives_zeros(spark, sf0001, tmp_path):
    totals, _ = train(spark, sf0001, tmp_path, [["{}", ""]])
    assert {(m, r.n_train, r.n_validation, r.n_correct) for m, r in totals.items()} == {("nb", 0, 0, 0), ("kmeans", 0, 0, None)}


def test_batches_are_replayed_whole_and_in_order(spark, tmp_path):
    table = spark.range(1000).select("id", (F.col("id") % 5 * 3).alias("batch_id")).repartition(4)
    folders = replay.store_batches(table, str(tmp_path))
    replay.announce(spark, str(tmp_path), folders)
    replay.announce(spark, str(tmp_path), folders[:1])
    seen = []
    stream = replay.stream_batches(spark, str(tmp_path), "id bigint, batch_id bigint",
                                   lambda batch, epoch: seen.append((batch.first().batch_id, sorted(r.id for r in batch.collect()))))
    jobs.run_available(stream, str(tmp_path / "checkpoint"))
    whole = [(3 * b, list(range(b, 1000, 5))) for b in range(5)]
    assert seen == whole + whole[:1]


def test_continued_run_equals_one_run_over_both_deliveries(spark, sf0001, tmp_path):
    first = tables.incidents(spark, sf0001).where("batch_id >= 28")
    later = tables.read_table(spark, sf0001, "later_incidents", tables.INCIDENT_COLUMNS).where("batch_id < 32")
    run = stream_queries.continue_run(spark, sf0001, str(tmp_path), "r", first)
    saved = {m: rows(run.store.load("r", m, 29).collect()) for m in run.models}
    run = stream_queries.continue_run(spark, sf0001, str(tmp_path), "r", later)
    again = stream_queries.continue_run(spark, sf0001, str(tmp_path), "r", first.unionByName(later.where("batch_id = 31")))
    assert {m: rows(again.store.load("r", m, 29).collect()) for m in again.models} == saved
    assert again.store.committed_batches("r") == [28, 29, 30, 31]
    assert again.metrics().groupBy("model").count().collect() and again.metrics().count() == 16

    both = first.unionByName(later)
    split = split_ops.with_split(feat_ops.build_features(both, tables.crime_categories(spark, sf0001), tables.police_districts(spark, sf0001)))
    learnt = split_ops.training_rows(split).groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.array(
        *[F.sum(F.col(c).cast("double")) for c in feat_ops.MODEL_FEATURES["nb"]]).alias("feature_sums"))
    assert rows(again.store.load("r", "nb", 31).where("n > 0").collect()) == rows(learnt.collect())


def test_anchors_change_no_validation_rows(spark, sf0001):
    off = stream_queries.stream_svm_accuracy(spark, sf0001)
    assert rows(off.collect()) == rows(learner_queries.svm_accuracy_by_batch(spark, sf0001).collect())


# Made-up frames: two are sent again in the next batch's delivery, and some records or lines cannot be read.
FIELDS = {f"f{i}": "1" for i in range(9)}
FRAMES = {1: json.dumps({"1": FIELDS, "x2": FIELDS}), 2: "broken", 3: json.dumps({"3": FIELDS}), 4: json.dumps({"4": {"f0": "1"}, "5": FIELDS, "6": {}})}


def frame_table(spark, numbers, delimiter=None):
    frames = [(n, n // 3, FRAMES[n]) for n in numbers]
    if delimiter:
        frames = [(1, 0, delimiter.join(FRAMES[n] for n in numbers))]
    return spark.createDataFrame(frames, "frame_id long, batch_id long, payload string").select(
        "frame_id", "batch_id", F.make_timestamp_ntz(*[F.lit(v) for v in (2020, 1, 1, 0, 0, 0)]).alias("received_at"), "payload")


def test_quarantine_report_is_exact_when_frames_return(spark, tmp_path):
    expected = [(0, "bad_key", 1, 1), (0, "invalid_json", 1, 1), (1, "wrong_fields", 2, 1)]
    stream_queries.ingest_stream(spark, frame_table(spark, [1, 3]), str(tmp_path))
    for numbers in ([2, 1, 4], [1, 2, 3, 4]):
        incidents = stream_queries.ingest_stream(spark, frame_table(spark, numbers), str(tmp_path))
        assert sorted(map(tuple, stream_queries.quarantine_report(spark, str(tmp_path)).collect())) == expected
        assert sorted(r.row_id for r in incidents.collect()) == [1, 3, 5]


@pytest.mark.parametrize("delimiter", ["}\\}", "|", "\n"])
def test_pieces_of_a_line_do_not_affect_each_other(spark, tmp_path, delimiter):
    whole = stream_queries.ingest_stream(spark, frame_table(spark, FRAMES, delimiter), str(tmp_path), delimiter)
    assert sorted(r.row_id for r in whole.collect()) == [1, 3, 5]
    assert sum(r.n_rejects for r in stream_queries.quarantine_report(spark, str(tmp_path)).collect()) == 4


def test_stream_ingests_what_the_batch_job_does(spark, sf0001):
    columns = ["row_id", "batch_id", "category", "x", "occurred_at"]
    streamed = stream_queries.stream_ingest_incidents(spark, sf0001).select(columns)
    assert rows(streamed.collect()) == rows(ingest_queries.ingest_incident_frames(spark, sf0001).select(columns).collect())


def test_lines_of_one_file_are_decoded_by_many_tasks(spark):
    lines = spark.range(20).repartition(1).select(F.concat(F.lit("made-up line "), "id").alias("value"))
    plan = live.new_records(lines)._jdf.queryExecution().optimizedPlan().toString()
    # The lines are dealt out below the decoding, which comes further up in the plan.
    assert f"Repartition {spark.conf.get('spark.sql.shuffle.partitions')}, true" in plan
