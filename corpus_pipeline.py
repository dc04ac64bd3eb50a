"""Prepare the documents of a data folder for training: filter, deduplicate, mask secrets, mix and encode.

Each stage is a function of (spark, docs, data_dir) that works on everything the stage before it kept.
Every result is written as Parquet to the shared folder and read again, so a lost executor
costs one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.llm import jobs, mixing, pieces, quality, secrets, simhash
from patrolstream.session import fresh_workspace
from patrolstream.sources.tables import read_table, write_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, as ``labels`` marks quality."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).where(~jobs.held_out("doc_id"))
    model = quality.fit_quality(docs, labels)
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal fingerprints, the one with the smallest doc_id.

    A document is known by its doc_id and text, so texts that share a doc_id, or have none, are judged
    one by one, and of rows that repeat both one stays.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("text"))
    named = docs.select(own.alias("doc_id"), simhash.fingerprint(F.col("text")).alias("fingerprint"))
    spare = simhash.near_duplicates(named).groupBy("doc_id", "component_id").count().where(
        "doc_id <> component_id or count > 1").checkpoint()
    rows = docs.select(F.struct(*docs.columns).alias("document"), own.alias("own"))
    single = rows.join(spare, F.col("own") == F.col("doc_id"), "left_anti")
    repeated = rows.join(spare.where("doc_id = component_id"), F.col("own") == F.col("doc_id"), "left_semi")
    return single.unionByName(repeated.dropDuplicates(["own"])).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask; no document goes."""
    found = secrets.find_secrets(docs, *secrets.fit(docs))
    text = secrets.masked(F.col("text"), F.col("secrets"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, in training order."""
    key = F.xxhash64("doc_id", "source", "text")
    sizes = docs.select(key.alias("doc_id"), "source", mixing.word_count(F.col("text")).alias("size"))
    due = mixing.mix_sources(sizes, jobs.curriculum_weights(docs)).where("size(due) > 0").select(
        F.col("doc_id").alias("mixed"), "due").dropDuplicates(["mixed"])
    rows = docs.select(F.struct(*docs.columns).alias("document"), key.alias("own")).join(due, F.col("own") == F.col("mixed"))
    ordered = mixing.in_training_order(rows.select("document", "own", F.explode("due").alias("due")), "due", "own")
    return ordered.select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with the public piece vocabulary, with the next best segmentations."""
    jobs.limit_encoding_memory(spark)
    encoded = pieces.encode(F.col("text"), jobs.piece_vocabulary(), jobs.SEGMENTATIONS)
    return docs.select("doc_id", "lang", "source", encoded.alias("encoded")).select("doc_id", "lang", "source", "encoded.*")


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix_by_curriculum),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), fresh_workspace(spark, "corpus"))
    return docs
