"""Bounded, reproducible samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 1000


def label_counts(rows: DataFrame, label: str) -> dict:
    """Rows per label value. Raises above ``MAX_LABELS`` values, as such a column is not a class label."""
    counts = rows.groupBy(label).count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different values in {label}")
    return {r[0]: r[1] for r in counts}


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int, counts: dict) -> DataFrame:
    """About ``per_label`` rows of each label (all where there are fewer), chosen by a hash of ``key``."""
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    place = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), 11) / float(2 ** 53)
    return rows.where(place < share[F.col(label)])
