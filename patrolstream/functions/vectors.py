"""Array forms of the coordinate vector and of the hashed sparse feature vector."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 18


def assemble(*cols: str) -> Column:
    """Pack columns into one array; null when any input is null, NaN kept inside."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return F.when(~any_null, F.array(*[F.col(c).cast("double") for c in cols]))


def unpack(arr: Column, names: list[str]) -> list[Column]:
    """The elements of an array column as scalar columns (null when the array is null)."""
    return [F.try_element_at(arr, F.lit(i + 1)).alias(n) for i, n in enumerate(names)]


def add_hashed_vector(df: DataFrame, columns: list[str], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add size, indices and values of the sparse vector in which a column's name chooses its slot.

    Null values are left out; zeros and NaN are kept.
    """
    hashed = FeatureHasher(inputCols=columns, outputCol="_hashed", numFeatures=width).transform(df)
    vector = F.unwrap_udt("_hashed")
    return hashed.withColumns({part: vector[part] for part in ("size", "indices", "values")}).drop("_hashed")
