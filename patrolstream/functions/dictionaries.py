"""Exact dictionary encoding of names to codes, and decoding back.

A dictionary with a bounded number of entries becomes a literal map inside the projection,
so encoding is a JVM-side lookup with no join or shuffle. A dictionary above the bound is
joined instead, and the optimizer picks the join strategy from its real size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LITERAL_MAP_LIMIT = 10_000

# Reported weekday names and their codes, Monday 1 to Sunday 7.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def literal_map(pairs) -> Column:
    """A map literal from (key, value) pairs; values may be plain values or columns."""
    return F.create_map(*[v if isinstance(v, Column) else F.lit(v) for pair in pairs for v in pair])


def lookup(df: DataFrame, key_col: str, dictionary, dict_key: str, dict_value: str, out_col: str,
           literal_limit: int = LITERAL_MAP_LIMIT) -> DataFrame:
    """Add ``out_col`` = ``dictionary[dict_value]`` where ``dictionary[dict_key]`` equals ``key_col`` exactly.

    Matching is case- and space-sensitive; a missing or null key gives null. ``dictionary`` is a
    DataFrame, or an already collected ``Mapping`` (see ``collect_mapping``) for jobs that encode
    many micro-batches with the same dictionary.
    """
    if isinstance(dictionary, Mapping):
        pairs = dictionary[(dict_key, dict_value)]
        if not pairs:
            return df.withColumn(out_col, F.lit(None).cast("string"))
        value = F.try_element_at(literal_map(pairs), F.col(key_col))
        return df.withColumn(out_col, value if isinstance(pairs[0][1], str) else value.cast("int"))
    entries = dictionary.select(dict_key, dict_value).limit(literal_limit + 1).collect()
    value_type = dictionary.schema[dict_value].dataType
    if len(entries) <= literal_limit:
        if not entries:
            return df.withColumn(out_col, F.lit(None).cast(value_type))
        mapping = literal_map((row[0], row[1]) for row in entries)
        return df.withColumn(out_col, F.try_element_at(mapping, F.col(key_col)).cast(value_type))
    right = dictionary.select(F.col(dict_key).alias("__dict_key"), F.col(dict_value).alias(out_col))
    return df.join(right, df[key_col] == right["__dict_key"], "left").drop("__dict_key")


def collect_mapping(dictionary: DataFrame, key: str, value: str, limit: int = LITERAL_MAP_LIMIT) -> dict:
    """A small dictionary table collected once, usable wherever a dictionary DataFrame is accepted.

    Both directions are kept: ``(key, value)`` and ``(value, key)`` pairs.
    """
    rows = dictionary.select(key, value).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"dictionary exceeds {limit} entries")
    pairs = [(r[0], r[1]) for r in rows]
    return {(key, value): pairs, (value, key): [(b, a) for a, b in pairs]}


def encode_category(df: DataFrame, categories, col: str = "category", out_col: str = "label"
                    ) -> DataFrame:
    """Category name to label code 1..39; anything not in the dictionary becomes null."""
    return lookup(df, col, categories, "category", "category_code", out_col)


def encode_district(df: DataFrame, districts, col: str = "district", out_col: str = "district_code"
                    ) -> DataFrame:
    """District name to code 1..10; anything not in the dictionary becomes null."""
    return lookup(df, col, districts, "district", "district_code", out_col)


def decode_label(df: DataFrame, categories, col: str = "label", out_col: str = "category_name"
                 ) -> DataFrame:
    """Label code back to its category name; the inverse of ``encode_category``."""
    return lookup(df, col, categories, "category_code", "category", out_col)


def weekday_name_code(col: Column) -> Column:
    """Code of an exactly spelled weekday name, Monday 1 to Sunday 7, else null."""
    mapping = literal_map((name, i + 1) for i, name in enumerate(WEEKDAY_NAMES))
    return F.try_element_at(mapping, col).cast("int")


def weekday_code(ts: Column) -> Column:
    """Calendar weekday of a timestamp, Monday 1 to Sunday 7."""
    return (F.weekday(ts) + 1).cast("int")
