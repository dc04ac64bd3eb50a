import random

from pyspark.sql import functions as F

from patrolstream.llm import quality


def made_up_texts(seed, n):
    """Invented sentences (good) and invented shouting (bad), for this test only."""
    rng = random.Random(seed)
    words = ["river", "market", "slowly", "the", "and", "under", "garden", "morning", "was", "quiet"]
    good = [" ".join(rng.choices(words, k=rng.randrange(20, 90))) + "." for _ in range(n)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(words, k=rng.randrange(20, 90))) for _ in range(n)]
    return good, bad


def tables(spark):
    good, bad = made_up_texts(1, 120)
    texts = [t for pair in zip(good, bad) for t in pair]
    documents = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(len(texts))] + [(7000, None), (None, 1)],
                                   "doc_id long, quality int")
    return documents, labels


def test_unseen_texts_are_told_apart(spark):
    model = quality.fit_quality(*tables(spark))
    good, bad = made_up_texts(2, 60)
    assert (quality.score_texts(good, model) >= 0.5).mean() > 0.95
    assert (quality.score_texts(bad, model) < 0.5).mean() > 0.95


def test_odd_texts_have_a_score(spark):
    documents, labels = tables(spark)
    model = quality.fit_quality(documents, labels)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a", "z"), (3, "a", "z"), (4, "word " * 60000, "w")],
                                "doc_id long, text string, quality string")
    out = {(r.doc_id, r.quality): r.s for r in odd.withColumn("s", quality.quality_score(F.col("text"), model)).collect()}
    assert out[1, "x"] == out[2, "y"] == model.prior
    assert all(0 <= s <= 1 for s in out.values())


def test_without_labels_every_text_gets_the_prior(spark):
    documents, labels = tables(spark)
    model = quality.fit_quality(documents, labels.limit(0))
    assert quality.score_texts(["some text", None], model).tolist() == [0.5, 0.5]
