import numpy as np
import pytest

from patrolstream.llm import vectors
from tests.llm.test_components import brute


def brute_links(rows, least):
    links, counts = [(i, i) for i, _, _ in rows], {i: 0 for i, _, _ in rows}
    for x, (i, v, a) in enumerate(rows):
        for j, w, b in rows[:x]:
            if a is None or a != b or v is None or w is None or len(v) != len(w) or not all(
                    c is not None and np.isfinite(c) for c in [*v, *w]) or not np.any(v) or not np.any(w):
                continue
            if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                links.append((i, j))
                counts[i] += 1
                counts[j] += 1
    return counts, brute(links)


@pytest.mark.parametrize("block", [vectors.BLOCK_VECTORS, 16])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(2)
    rows = []
    for group in range(60):
        centre = rng.normal(size=24)
        for _ in range(rng.choice([1, 2, 5, 12])):
            rows.append([len(rows) * 7 % 1009, (centre + rng.normal(size=24) * 0.1).tolist(), int(group % 3)])
    rows += [[5000 + i, rows[4][1], rows[4][2]] for i in range(30)]
    rows += [[6000, None, 1], [6001, [0.0] * 24, 1], [6002, [float("nan")] * 24, 1], [6003, rows[0][1], None],
             [6004, [1.0, None] * 12, 1], [6005, [1.0], 1], [6006, [2.0], 1], [6007, [], 1]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    out = vectors.near_vectors(df).collect()
    counts, roots = brute_links([tuple(r) for r in rows], 0.98)
    assert len(out) == len(rows)
    found, wanted = sum(r.n_links for r in out), sum(counts.values())
    assert all(r.n_links <= counts[r.vec_id] for r in out) and found >= 0.99 * wanted
    assert {r.vec_id: r.component_id for r in out} == roots


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(df).collect() == []


@pytest.mark.parametrize("lean", [0.0, 3.0])
def test_lists_stay_short_and_find_pairs(lean):
    """With ten times the vectors and pivots, each vector meets less than four times as many others, not ten times."""
    rng = np.random.default_rng(4)
    direction = np.full(32, lean)

    def met(n):
        rows = rng.normal(size=(n, 32)) + direction
        index = vectors.fit_index(list(rows[:2000]), n // 20, 0.98)
        units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        found = vectors.nearest_pivots(units, index)
        turned = units[:500] + rng.normal(size=(500, 32)) * 0.2 / np.sqrt(32) * 0.95
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        again = vectors.nearest_pivots(turned, index)
        shared = [len(np.intersect1d(a, b)) >= vectors.SHARED for a, b in zip(found, again)]
        assert np.mean(shared) >= 0.95
        return (np.bincount(found.ravel()).astype(float) ** 2).sum() / n

    assert met(20_000) < 4 * met(2_000)


def test_recall_where_all_vectors_share_a_direction(spark):
    rng = np.random.default_rng(5)
    rows = []
    for group in range(400):
        centre = rng.normal(size=32) + 3
        rows += [[2 * group + i, (centre + i * rng.normal(size=32) * 0.4).tolist(), 1] for i in range(2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    counts, _ = brute_links([tuple(r) for r in rows], 0.98)
    out = {r.vec_id: r.n_links for r in vectors.near_vectors(df).collect()}
    assert sum(counts.values()) > 100 and all(out[i] <= n for i, n in counts.items())
    assert sum(out.values()) >= 0.95 * sum(counts.values())
