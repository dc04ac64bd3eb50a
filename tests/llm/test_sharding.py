from collections import Counter

from pyspark.sql import functions as F

from patrolstream.llm import sharding


def place(spark, n, weights):
    rows = spark.range(n).select("id", sharding.rendezvous_shard(F.col("id"), weights).alias("shard")).collect()
    return {r.id: r.shard for r in rows}


def test_new_shard_takes_rows_only_into_itself(spark):
    before = place(spark, 5000, {s: 1.0 for s in range(8)})
    after = place(spark, 5000, {s: 1.0 for s in range(9)})
    moved = {after[k] for k in before if after[k] != before[k]}
    assert moved == {8}
    assert 5000 / 9 * 0.8 < sum(after[k] != before[k] for k in before) < 5000 / 9 * 1.2


def test_weights_set_the_shares(spark):
    counts = Counter(place(spark, 20000, {0: 1.0, 1: 3.0}).values())
    assert 0.73 < counts[1] / 20000 < 0.77


def test_slots_are_gapless_with_nulls_repeats_and_clashing_names(spark):
    rows = [(None, "a", 7)] * 40 + [(1, "b", 7)] * 25 + [(2, None, 7)]
    df = spark.createDataFrame(rows, "shard int, part string, slot long").repartition(5)
    out = sharding.number_rows(df, "shard").collect()
    assert len(out) == len(rows)
    for shard, n in ((None, 40), (1, 25), (2, 1)):
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))


def test_empty_table(spark):
    df = spark.createDataFrame([], "shard int")
    assert sharding.number_rows(df, "shard").collect() == []
