"""Mixing sources to target weights along a curriculum.

Each source has a target number of words and a schedule: how its share rises or falls during
training, as weights at points in time from 0 to 1. Inside a source, documents stand in a
pseudo-random order on an axis of cumulative words; the axis is walked again for repeats until
the target is met. Integrating the schedule gives how many words a source has delivered by any
time; inverting that gives the time at which each document is due.

All steps are DataFrame operations. Running sums are taken inside (source, hash bucket) groups and
offset by bucket totals, so a source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstream.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096
EVEN = ((0.0, 1.0), (1.0, 1.0))


def word_count(text: Column) -> Column:
    """Number of runs without white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A never-null join key that keeps a null source apart from every text."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def capped_targets(sources: DataFrame, most_repeats: float) -> DataFrame:
    """Share the words of all sources by weight, giving none more than ``most_repeats`` times its own size.

    ``sources`` has one row per source with ``source_size`` and ``weight``; adds ``target``. What a
    full source cannot take goes to the others by weight. Sources fill up in the order of
    size per weight, so one sorted pass finds which are full.
    """
    by_fullness = Window.orderBy(F.col("source_size") / F.col("weight"), "key")
    before, onward = (by_fullness.rowsBetween(Window.unboundedPreceding, -1),
                      by_fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most_repeats))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    marked = sources.withColumn("full", limit * F.sum("weight").over(onward) <= left * F.col("weight")).withColumn(
        "everything", F.sum("source_size").over(everything))
    free = F.col("everything") - F.sum(F.when(F.col("full"), limit).otherwise(0.0)).over(everything)
    free_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return marked.withColumn("target", F.when(F.col("full"), limit).otherwise(free * F.col("weight") / free_weight)
                             ).drop("full", "everything")


def schedule_segments(points: Column) -> Column:
    """Straight segments of a schedule with the area under the line before each and under all of them."""
    def segment(i: Column) -> Column:
        a, b = points[i], points[i + 1]
        return F.struct(a["at"].alias("start"), (b["at"] - a["at"]).alias("length"), a["weight"].alias("first"),
                        b["weight"].alias("last"), ((a["weight"] + b["weight"]) / 2 * (b["at"] - a["at"])).alias("area"))

    return F.transform(F.sequence(F.lit(0), F.size(points) - 2), segment)


def due_time(fraction: Column, segments: Column) -> Column:
    """When a source with this schedule has delivered ``fraction`` of its target: the inverse of the integral."""
    total = F.aggregate(segments, F.lit(0.0), lambda acc, s: acc + s["area"])
    start = F.struct((fraction * total).alias("left"), F.lit(None).cast("double").alias("time"))

    def walk(state: Column, s: Column) -> Column:
        slope = (s["last"] - s["first"]) / s["length"]
        root = s["first"] + F.sqrt(F.greatest(F.lit(0.0), s["first"] * s["first"] + 2 * slope * state["left"]))
        inside = s["start"] + F.when(root > 0, F.least(s["length"], 2 * state["left"] / root)).otherwise(0.0)
        here = state["time"].isNull() & (state["left"] <= s["area"])
        return F.struct((state["left"] - s["area"]).alias("left"),
                        F.when(here, inside).otherwise(state["time"]).alias("time"))

    last = F.element_at(segments, -1)
    return F.coalesce(F.aggregate(segments, start, walk)["time"], last["start"] + last["length"])


def mix_sources(documents: DataFrame, weights: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """How many words the mix takes from each document, and when in training each copy is due.

    ``documents``: doc_id, source, size (words; null counts as 0). ``weights``: one row per source with
    weight and optionally ``schedule`` (array of (at, weight) points from time 0 to 1; even if null).
    Returns doc_id, source, size, source_size, target, taken and ``due`` (array of times, one per copy
    taken, empty where none is). A copy is taken when its middle word lies before the target, so a
    source misses its target by at most half a document. Sources without words take nothing. Equal
    doc_ids are allowed; the order depends only on doc_id and size, so reruns agree.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                            source_key(F.col("source")).alias("key")).checkpoint()
    mixed = F.xxhash64(F.col("doc_id").cast("string"), F.col("size"))
    rows = rows.withColumn("order", mixed).withColumn("bucket", F.pmod(mixed, F.lit(BUCKETS)))
    buckets = rows.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    sizes = buckets.groupBy("key").agg(F.sum("words").alias("source_size"))
    even = F.array(*[F.struct(F.lit(a).alias("at"), F.lit(w).alias("weight")) for a, w in EVEN])
    schedule = F.coalesce(F.col("schedule"), even) if "schedule" in weights.columns else even
    weights = weights.select(source_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight"),
                             schedule_segments(schedule).alias("segments"))
    targets = capped_targets(sizes.join(weights, "key"), most_repeats).drop("weight")
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("key", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("key", "bucket").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("upto", F.sum("size").over(inside)).join(offsets, ["key", "bucket"])
    placed = placed.join(targets, "key")
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    copies = F.when((F.col("size") > 0) & (F.col("target") > middle),
                    F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0).cast("int")
    placed = placed.withColumn("middle", middle).withColumn("copies", copies)
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: due_time(
        (k * F.col("source_size") + F.col("middle")) / F.col("target"), F.col("segments")))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"),
                         F.when(F.col("copies") > 0, times).otherwise(F.array().cast("array<double>")).alias("due"))


def in_training_order(rows: DataFrame, due: str, key: str) -> DataFrame:
    """Range-sort rows by the time they are due, ties by ``key``: later files hold later training positions."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(due).asc_nulls_last(), F.col(key)]
    return rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
