"""Corpus jobs over the tables of a data folder: one function of (spark, data_dir) per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstream.llm import (divergence, fingerprints, language, licenses, mixing, passages, pieces, quality, secrets, sharding, simhash,
                              vectors)
from patrolstream.sources.tables import read_table

N_SHARDS = 24
SEGMENTATIONS = 3
PIECE_MODEL = "piece_bpe_32k.model"
ENCODED_BYTES_PER_BATCH = 8 << 20


def held_out(doc_id: str) -> Column:
    """True for the third of all documents that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 24 equal shards by its doc_id, with a gapless slot inside the shard.

    ``grown_shard`` is the shard the document would have with one more shard. Null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    even = {s: 1.0 for s in range(N_SHARDS)}
    placed = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.rendezvous_shard(F.col("doc_id"), even).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), even | {N_SHARDS: 1.0}).alias("grown_shard"))
    return sharding.number_rows(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def curriculum_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources by code point (null last), each with a schedule.

    Light sources lead early in training, heavy ones late; the middle ones keep an even pace.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.select("source").distinct().withColumn("weight", (place % 3 + 1).cast("double"))
    lean = (F.col("weight") - 2) / 2
    return weighted.withColumn("schedule", F.array(
        F.struct(F.lit(0.0).alias("at"), (1 - lean).alias("weight")),
        F.struct(F.lit(1.0).alias("at"), (1 + lean).alias("weight"))))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a three-phase curriculum takes from each document, in training order.

    No document is used more than three times.
    """
    documents = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"]).select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(documents, curriculum_weights(documents), most_repeats=3.0)
    return mixing.in_training_order(mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "due", F.try_element_at(F.col("due"), F.lit(1)).alias("first_due")),
        "first_due", "doc_id")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from 0 to 1, learnt from the labelled documents that are not held out."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).where(~held_out("doc_id"))
    model = quality.fit_quality(documents, labels)
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"),
                              quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = language.fit_languages(documents.where(~held_out("doc_id")))
    return documents.select("doc_id", held_out("doc_id").alias("held_out"),
                            language.language(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced edition of it, and compare it with both that and the next document."""
    return fingerprints.compare_with_next(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the smallest doc_id that a chain of near-equal fingerprints reaches."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    grouped = simhash.near_duplicates(documents.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint")))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more; ``kept`` marks one vector of each group."""
    rows = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    return vectors.near_vectors(rows, min_cosine=0.98).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = secrets.find_secrets(documents, *secrets.fit(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.listed(fixed), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that a document with a smaller doc_id has."""
    return passages.remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]), digest=True)


def piece_vocabulary(folder: str | None = None) -> pieces.Vocabulary:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names; read on the driver only."""
    return pieces.load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def limit_encoding_memory(spark: SparkSession) -> None:
    """Send texts to Python by their bytes, not only by their number: long texts would make batches that fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ENCODED_BYTES_PER_BATCH)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, its next two best segmentations, and whether decoding gives the text back."""
    limit_encoding_memory(spark)
    vocabulary = piece_vocabulary()
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = documents.withColumn("encoded", pieces.encode(F.col("text"), vocabulary, SEGMENTATIONS))
    return encoded.select("doc_id", F.size("encoded.ids").alias("n_pieces"), "encoded.*")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the 50 terms that mark each source."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document: places of the fixed phrases, labels, and the best share of a notice's words."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = licenses.find_notices(F.col("text"), licenses.corpus_order(documents))
    phrases = F.array(*[F.lit(n.label) for n in licenses.NOTICES if n.phrase])
    base = F.filter("found.notices", lambda n: F.array_contains(phrases, n["label"]))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    starts = F.transform("base", lambda n: n["start"])
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found", base.alias("base")).select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.col("found.notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found.notices", lambda n: n["contained"])), F.lit(0.0)).alias("score"))
