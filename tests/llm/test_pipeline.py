import corpus_pipeline
from patrolstream.llm import mixing
from patrolstream.sources.tables import read_table


def test_stages_take_effect(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        kept = kept.checkpoint()
        before, after = docs.count(), kept.count()
        assert 0 < after
        if name in ("quality", "near copies"):
            assert 0.5 * before < after < before
            assert kept.join(docs, docs.columns, "left_anti").count() == 0
        if name == "secrets":
            assert after == before
            assert kept.where("text rlike 'token = \"[0-9a-f]{24}'").count() == 0
        if name == "mix":
            words = [d.selectExpr("text").agg({"text": "count"}).first()[0] and
                     d.select(mixing.word_count(d.text).alias("n")).groupBy().sum("n").first()[0] for d in (docs, kept)]
            assert abs(words[1] / words[0] - 1) < 0.15
        docs = kept
    encoded = corpus_pipeline.encode_pieces(spark, docs, sf0001)
    assert encoded.where("size(ids) > 0").count() == docs.count()


def test_odd_rows_pass(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(60)
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0)], docs.schema)
    docs = docs.unionByName(odd).checkpoint()
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001).checkpoint()
    assert docs.count() > 0


def test_near_copies_are_told_apart_by_id_and_text(spark, sf0001):
    schema = read_table(spark, sf0001, "documents").schema
    first, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("river", "stone"))
    rows = [(1, first), (5, first), (5, other), (7, other), (None, "a text without an id"), (9, None), (9, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], schema)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf0001)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        (1, first), (5, other), (None, "a text without an id"), (9, None)}
    assert kept.count() == 4
