import random

import pytest
from pyspark.sql import functions as F

from patrolstream.llm import mixing


def brute_targets(sizes, weights, repeats):
    """Share by weight, close the sources above their limit, and share again what is left."""
    closed = set()
    while True:
        left = sum(sizes.values()) - sum(repeats * sizes[s] for s in closed)
        open_weight = sum(w for s, w in weights.items() if s not in closed)
        share = {s: left * weights[s] / open_weight for s in sizes if s not in closed} if open_weight else {}
        over = {s for s in share if share[s] > repeats * sizes[s]}
        if not over:
            return {s: share.get(s, repeats * sizes[s]) for s in sizes}
        closed |= over


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "c", None]), rng.randrange(0, 60)) for i in range(3000)]
    rows += [(9000, "tiny", 4), (9001, "tiny", 3), (9002, "none", 0), (9003, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, None: 1.0, "tiny": 2.0, "none": 1.0}
    points = spark.createDataFrame([(s, w, [(0.0, 0.0), (0.5, 2.0), (1.0, 1.0)]) for s, w in weights.items()],
                                   "source string, weight double, schedule array<struct<at:double,weight:double>>")
    return rows, weights, mixing.mix_sources(docs, points).collect()


def test_targets_match_repeated_sharing(mixed):
    rows, weights, out = mixed
    sizes = {s: sum(r[2] or 0 for r in rows if r[1] == s) for s in weights}
    want = brute_targets(sizes, weights, 3)
    assert len(out) == len(rows)
    for r in out:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])


def test_taken_words_meet_the_targets(mixed):
    _, weights, out = mixed
    for source in weights:
        own = [r for r in out if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken == r.size * len(r.due) and len(r.due) <= 3 for r in own)


def test_due_times_follow_the_schedule(mixed):
    _, _, out = mixed
    times = [(t, r.size) for r in out if r.source == "b" for t in r.due]
    words = sum(s for _, s in times)
    early = sum(s for t, s in times if t <= 0.5) / words
    assert early == pytest.approx(0.5 / 1.25, abs=0.02)


def test_due_time_inverts_the_integral(spark):
    points = F.array(*[F.struct(F.lit(a).alias("at"), F.lit(w).alias("weight")) for a, w in ((0.0, 1.0), (0.25, 3.0), (1.0, 0.0))])
    fractions = [0.0, 0.1, 0.5, 0.9, 1.0]
    df = spark.createDataFrame([(f,) for f in fractions], "f double")
    got = [r[0] for r in df.select(mixing.due_time(F.col("f"), mixing.schedule_segments(points))).collect()]

    def area(t):
        return t + 4 * t * t if t <= 0.25 else 0.5 + 3 * (t - 0.25) - 2 * (t - 0.25) ** 2

    assert [area(t) / area(1.0) for t in got] == pytest.approx(fractions, abs=1e-6)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    weights = spark.createDataFrame([], "source string, weight double")
    assert mixing.mix_sources(docs, weights).collect() == []
