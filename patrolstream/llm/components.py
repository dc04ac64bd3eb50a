"""Connected components of links that do not fit one machine.

Alternating star contraction: every node points all its larger (then all its smaller) neighbours at
the smallest node it knows, until each component is a star around its smallest node. A round is
an aggregate and a join, so a node that a third of all links touch is never gathered in one place.
Each round is checkpointed to the shared folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstream.session import ensure_checkpoint_dir


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """One round over links (a > b)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component: (node, root), the roots themselves left out.

    ``links`` has the columns a and b in any order; repeated links, self-links and nulls are harmless.
    """
    ensure_checkpoint_dir(links.sparkSession)
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = current.checkpoint(), None
    while True:
        state = tuple(current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        current, before = _point_at_smallest(current).checkpoint(), state


def merge_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of rows a[i] and b[i]; ``root`` holds for each row the smallest row of its group."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while not np.array_equal(root, shorter := root[root]):
            root = shorter
