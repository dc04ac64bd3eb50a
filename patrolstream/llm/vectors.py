"""Near-duplicate embeddings with a pivot-permutation index.

Pivots are reference vectors from a bounded sample of the data. Each vector is described by its
nearest pivots in order and stored in one inverted list per pivot. Vectors that share
several of these pivots are candidates, and the cosine decides. A pair that meets in more than one
list counts in the list of its lowest shared pivot only.

The number of pivots grows with the table, so that lists stay short. The mean vector is
subtracted before vectors are described; otherwise vectors that all point one way would share the same few pivots.
How many nearest pivots describe a vector is measured on pairs that are just alike enough, made from the sample.

Equal vectors are indexed once and counted by their number. Long lists are cut into blocks, and every
pair of blocks is compared in a task of its own. Pairs are counted and merged inside the task and never written out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstream.llm.components import connected_components, merge_groups
from patrolstream.session import ensure_checkpoint_dir

PIVOTS = 128  # at least
PIVOT_BYTES = 32_000_000  # at most, as every task holds them; beyond it lists get longer, and none is lost
NEAREST = (6, 10, 16, 24, 32)
SHARED = 2
RECALL = 0.99
TRIALS = 1000
BLOCK_VECTORS = 1024
SIMILARITIES_AT_ONCE = 4_000_000


class Index(NamedTuple):
    """Reference points, as offsets from the mean vector, and how many of them describe a vector."""

    centre: np.ndarray
    pivots: np.ndarray
    nearest: int


def spaced(units: np.ndarray, n: int, max_cosine: float) -> np.ndarray:
    """Positions of the first ``n`` unit vectors that are not alike, so that groups of copies do not take all pivots."""
    chosen = np.zeros(0, int)
    for start in range(0, len(units), BLOCK_VECTORS):
        block = np.arange(start, min(start + BLOCK_VECTORS, len(units)))
        if len(chosen):
            block = block[(units[block] @ units[chosen].T).max(axis=1) < max_cosine]
        alike = units[block] @ units[block].T >= max_cosine
        free = np.ones(len(block), bool)
        for i in range(len(block)):
            if free[i]:
                free[i + 1:] &= ~alike[i, i + 1:]
        chosen = np.concatenate([chosen, block[free]])[:n]
        if len(chosen) == n:
            break
    return chosen


def nearest_pivots(units: np.ndarray, index: Index, nearest: int | None = None) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first. Pivots are cut or zero-filled to the vectors' size."""
    size = min(units.shape[1], index.pivots.shape[1])
    pivots, nearest = index.pivots[:, :size].T, min(nearest or index.nearest, len(index.pivots))
    rows = max(1, SIMILARITIES_AT_ONCE // max(1, len(index.pivots)))
    out = [np.zeros((0, nearest), int)]
    for start in range(0, len(units), rows):
        alike = (units[start:start + rows, :size] - index.centre[:size]) @ pivots
        found = np.argpartition(-alike, nearest - 1, axis=1)[:, :nearest]
        out.append(np.take_along_axis(found, np.argsort(-np.take_along_axis(alike, found, 1), axis=1, kind="stable"), 1))
    return np.concatenate(out)


def fit_index(vectors: list[np.ndarray], n_pivots: int, min_cosine: float, shared: int = SHARED) -> Index:
    """Choose up to ``n_pivots`` pivots, and the fewest nearest ones that find ``RECALL`` of the trial pairs.

    A trial pair is a sampled vector and one turned away from it in a random direction until their cosine is ``min_cosine``.
    """
    size = max((len(v) for v in vectors), default=0)
    units = np.zeros((len(vectors), size))
    for unit, v in zip(units, vectors):
        unit[:len(v)] = _unit_rows(pd.Series([v]))[0]
    centre = units.mean(axis=0) if len(units) > 1 else np.zeros(size)
    pivots = units[spaced(units, n_pivots, min_cosine)] - centre
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-12)
    index = Index(centre, pivots, min(NEAREST[-1], len(pivots)))
    if len(pivots) <= NEAREST[0]:
        return index
    some = units[-TRIALS:]
    turn = np.random.default_rng(0).normal(size=some.shape) * (some != 0)
    turn -= (turn * some).sum(axis=1, keepdims=True) * some
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    turned = min_cosine * some + np.sqrt(1 - min_cosine ** 2) * turn
    one, other = nearest_pivots(some, index), nearest_pivots(turned, index)
    same = one[:, :, None] == other[:, None, :]
    for nearest in NEAREST:
        if (same[:, :nearest, :nearest].sum(axis=(1, 2)) >= shared).mean() >= RECALL:
            return index._replace(nearest=min(nearest, len(pivots)))
    return index


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of huge or tiny components in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(min_cosine: float, shared: int):
    """Links inside one tile: all pairs of a block, or all pairs between two blocks."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        units, copies = _unit_rows(rows["embedding"]), rows["copies"].to_numpy()
        names, order = np.unique(np.stack(rows["nearest"].to_numpy()), return_inverse=True)
        listed = np.zeros((len(rows), len(names)), np.float32)
        np.put_along_axis(listed, order.reshape(len(rows), -1), 1.0, axis=1)
        pivot = np.searchsorted(names, int(key[2]))
        blocks = rows["block"].to_numpy()
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        if key[3] // key[4] != key[3] % key[4] and blocks.min() == blocks.max():
            return pd.DataFrame({"vec": [], "root": [], "links": []})
        linked = listed[left] @ listed[right].T >= shared
        linked &= listed[left, :pivot] @ listed[right, :pivot].T == 0
        linked &= units[left] @ units[right].T >= min_cosine
        counts = np.zeros(len(rows), np.int64)
        if blocks.min() == blocks.max():
            np.fill_diagonal(linked, False)
            counts[left] = linked @ copies[right]
        else:
            counts[left], counts[right] = linked @ copies[right], copies[left] @ linked
        a, b = np.nonzero(linked)
        root = merge_groups(np.arange(len(rows)), left[a], right[b])
        found = np.flatnonzero(counts)
        vec = rows["vec"].to_numpy()
        return pd.DataFrame({"vec": vec[found], "root": vec[root[found]], "links": counts[found]})

    return run


def comparable(embedding: Column) -> Column:
    """True for vectors with a direction: not null or empty, all components finite, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_vectors(embeddings: DataFrame, min_cosine: float = 0.98, shared: int = SHARED) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    ``embeddings``: vec_id, embedding (array of numbers), label. Returns per row vec_id, n_links (other rows linked
    directly) and component_id (smallest vec_id reachable). Rows without a label or a direction link with
    nothing. Vectors of different length are never compared. Every vector is indexed; only the pivots come from a sample.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.col("label").isNotNull() & comparable(F.col("embedding"))
    digest = F.struct(F.size("embedding").alias("size"), F.xxhash64("embedding").alias("h1"),
                      F.xxhash64(F.lit(1), F.reverse("embedding")).alias("h2"))
    keyed = rows.withColumn("same", F.when(usable, digest))
    distinct = keyed.where("same is not null").groupBy("label", "same").agg(
        F.min("vec_id").alias("vec"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")).checkpoint()
    sizes = distinct.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.max("same.size").alias("size"))
    most, size = sizes.agg(F.max("n"), F.max("size")).first()
    n_pivots = max(PIVOTS, min(NEAREST[0] * (most or 0) // BLOCK_VECTORS, PIVOT_BYTES // (8 * (size or 1))))
    sample = distinct.orderBy(F.xxhash64("vec", F.lit("pivot")), "vec").select("embedding").limit(max(TRIALS, 2 * n_pivots))
    index = fit_index(list(sample.toArrow()["embedding"].to_pandas()), n_pivots, min_cosine, shared)

    @F.pandas_udf("array<int>")
    def described(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for _, at in vectors.groupby(vectors.map(len)).groups.items():
            out.loc[at] = list(nearest_pivots(_unit_rows(vectors.loc[at]), index))
        return out

    listed = distinct.withColumn("size", F.col("same.size")).withColumn("nearest", described(F.col("embedding")))
    lists = listed.select("label", "size", "vec", "copies", "embedding", "nearest", F.explode("nearest").alias("pivot"))
    lengths = listed.select("label", "size", F.explode("nearest").alias("pivot")).groupBy("label", "size", "pivot").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("long").alias("blocks"))
    cut = lists.join(lengths, ["label", "size", "pivot"]).withColumn(
        "block", F.pmod(F.xxhash64("vec", F.lit("block")), F.col("blocks")))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: (
        F.least("block", other) * F.col("blocks") + F.greatest("block", other)))
    links = cut.withColumn("tile", F.explode(tiles)).groupBy("label", "size", "pivot", "tile", "blocks").applyInPandas(
        _compare(min_cosine, min(shared, len(index.pivots))), "vec long, root long, links long").checkpoint()
    roots = connected_components(links.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    direct = links.groupBy("vec").agg(F.sum("links").alias("links"))
    found = (distinct.select("label", "same", "vec", "copies").join(direct, "vec", "left")
             .join(roots, F.col("vec") == F.col("node"), "left")
             .select("label", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "vec").alias("component_id")))
    return keyed.select("vec_id", "label", "same").join(found, ["label", "same"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
