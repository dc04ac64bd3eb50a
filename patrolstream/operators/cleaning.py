"""Repairing incident records before training: names that are almost dictionary names, and places outside the city.

A coordinate far off stretches its whole batch's scaling, and a misspelt name costs the record.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstream.functions.dictionaries import lookup
from patrolstream.operators.features import dedupe_records

CITY = (-123.0, -122.0, 37.0, 38.0)  # x from, x to, y from, y to


def _folded(name: Column) -> Column:
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def repair_names(records: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Replace values that equal a name but for surrounding spaces and the case of A to Z; others stay as written.

    ``names`` has the names in a column called ``column``. A value that is a name itself never changes; of several names
    that fit, the smallest is taken.
    """
    entries = names.groupBy(_folded(F.col(column)).alias("folded")).agg(F.sort_array(F.collect_set(column)).alias("fitting"))
    keyed = records.withColumn("__folded", _folded(F.trim(column)))
    found = lookup(keyed, "__folded", entries, "folded", "fitting", "__fitting")
    repaired = F.when(F.array_contains("__fitting", F.col(column)), F.col(column)).otherwise(
        F.coalesce(F.get("__fitting", F.lit(0)), column))
    return found.withColumn(column, repaired).drop("__folded", "__fitting")


def is_good_place(box: tuple[float, float, float, float] = CITY) -> Column:
    """Both coordinates lie in the box, ends included; null and NaN never do."""
    return F.coalesce(F.col("x").between(box[0], box[1]) & F.col("y").between(box[2], box[3]), F.lit(False))


def usual_places(records: DataFrame, box: tuple[float, float, float, float] = CITY) -> DataFrame:
    """Each address's most frequent good place (ties: smaller x, then smaller y), counted over distinct records."""
    counts = dedupe_records(records.select("row_id", "address", "x", "y")).where(
        is_good_place(box) & F.col("address").isNotNull()).groupBy("address", "x", "y").count()
    first = F.min(F.struct((-F.col("count")).alias("order"), "x", "y")).alias("first")
    return counts.groupBy("address").agg(first).select("address", F.struct("first.x", "first.y").alias("usual"))


def clean_records(incidents: DataFrame, categories: DataFrame, districts: DataFrame,
                  box: tuple[float, float, float, float] = CITY) -> DataFrame:
    """Distinct records with repaired names and places, and ``repairs``: the names of the columns that changed.

    Good places stay. Any other is replaced by the usual place of the record's address, or by nulls where there is none.
    Only records with a bad place are joined, so an address that very many records share is no hot key.
    """
    records = dedupe_records(incidents)
    good = records.where(is_good_place(box))
    bad = records.where(~is_good_place(box))
    placed = bad.join(usual_places(incidents, box), "address", "left").select(
        *[F.col(f"usual.{c}").alias(c) if c in ("x", "y") else F.col(c) for c in incidents.columns],
        F.struct("x", "y", "category", "district").alias("before"))
    rows = good.withColumn("before", F.struct("x", "y", "category", "district")).unionByName(placed)
    rows = repair_names(repair_names(rows, "category", categories), "district", districts)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in ("category", "district", "x", "y")]))
    return rows.withColumn("repairs", changed).drop("before")


def repair_report(cleaned: DataFrame) -> DataFrame:
    """Repairs by batch and column, and how many of them left the column empty."""
    values = F.create_map(*[v for c in ("category", "district", "x", "y") for v in (F.lit(c), F.col(c).cast("string"))])
    repairs = cleaned.select("batch_id", values.alias("values"), F.explode("repairs").alias("column"))
    return repairs.groupBy("batch_id", "column").agg(
        F.count(F.lit(1)).alias("n_repaired"), F.count_if(F.col("values")[F.col("column")].isNull()).alias("n_emptied"))
