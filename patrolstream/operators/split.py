"""Reproducible holdout split and the completeness rule for training rows.

A record is in the holdout when the MD5 digest of ``"<seed>:<row_id>"`` (32 lower-case hex
digits) sorts below the hex threshold of the holdout share. The split depends only on the
record key, so it is the same in every run, batch and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = "42"
DEFAULT_SHARE = 0.2
TRAINING_FEATURES = ("district_code", "x_scaled", "y_scaled", "hour")


def share_threshold(share: float) -> str:
    """Eight hex digits t with P(md5 prefix < t) = share (0.2 gives '33333333')."""
    return format(min(int(share * (1 << 32)), (1 << 32) - 1), "08x")


def is_validation(row_id: Column, seed: str = DEFAULT_SEED, share: float = DEFAULT_SHARE) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string"))) < F.lit(share_threshold(share))


def is_complete(label: str | None = "label") -> Column:
    """Label, district and hour present; scaled coordinates present and not NaN."""
    ok = F.col("district_code").isNotNull() & F.col("hour").isNotNull()
    if label:
        ok = ok & F.col(label).isNotNull()
    for c in ("x_scaled", "y_scaled"):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return ok


def with_split(feats: DataFrame, seed: str = DEFAULT_SEED, share: float = DEFAULT_SHARE) -> DataFrame:
    """Add ``complete`` and ``is_validation`` flags to a feature table."""
    return feats.withColumns({"complete": is_complete(), "is_validation": is_validation(F.col("row_id"), seed, share)})


def training_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("complete") & ~F.col("is_validation"))


def validation_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("complete") & F.col("is_validation"))
