"""Small batches and tables are handled without the overhead that large ones need."""

import pytest

from patrolstream.plans import cluster_queries
from patrolstream.sources import frames as fr
from patrolstream.sources import tables
from patrolstream.streaming import jobs
from patrolstream.streaming.trainer import ALL_MODELS, BatchTrainer


@pytest.fixture()
def trainer(spark, sf0001, tmp_path):
    return BatchTrainer(spark, str(tmp_path), "r", tables.crime_categories(spark, sf0001), tables.police_districts(spark, sf0001),
                        ALL_MODELS, tables.label_anchors(spark, sf0001), cluster_queries.seed_centres(spark, sf0001), preview_rows=0)


def plan(df):
    return df._jdf.queryExecution().toString()


def test_states_and_anchors_are_read_without_python_workers(spark, trainer):
    for table in [trainer.anchors, *[state.to_df(spark) for state in trainer.states_before(0).values()]]:
        assert "LocalRelation" in plan(table) and "ExistingRDD" not in plan(table)


def test_small_batch_lies_in_one_piece(spark, sf0001, trainer):
    pieces = []
    trainer.before_learning = lambda feats, batch_id, states: pieces.append(feats.rdd.getNumPartitions())
    trainer.process_incidents(tables.incidents(spark, sf0001).where("batch_id = 0"))
    assert pieces == [1]


def test_noting_frames_keeps_decoded_ones_in_memory(spark, sf0001, tmp_path):
    frames, seen = tables.incident_frames(spark, sf0001), str(tmp_path / "seen")
    jobs.note_frames(frames.where("frame_id % 2 = 0"), 0, seen)
    judged = fr.judged_records(jobs.unseen_frames(frames, 1, seen)).persist()
    assert judged.selectExpr("frame_id % 2").distinct().collect() == [(1,)]
    in_memory = set(spark.sparkContext._jsc.getPersistentRDDs())
    jobs.note_frames(frames, 1, seen)
    assert in_memory and in_memory <= set(spark.sparkContext._jsc.getPersistentRDDs())
    judged.unpersist()
