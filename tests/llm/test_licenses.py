import random
import re

import pytest
from pyspark.sql import functions as F

from patrolstream.llm import licenses
from patrolstream.llm.licenses import Notice

NOTICES = (Notice("ab", "a b", 1.0, phrase=True), Notice("aab", "a a b", 1.0, phrase=True),
           Notice("most", "c d e f g h a", 0.7), Notice("all", "e f é", 1.0))


def words(text):
    return re.findall("[0-9a-z\u0080-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_phrases(text, notice):
    w, p = words(text), notice.text.split()
    return [i for i in range(len(w)) if w[i:i + len(p)] == p]


def plain_labels(text, notices, step):
    """Labels that any block of two steps holds."""
    w = words(text)
    blocks = [set(w[i:i + 2 * step]) for i in range(0, len(w), step)]
    return {n.label for n in notices if not n.phrase for b in blocks if len(b & set(n.text.split())) >= n.contained * len(set(n.text.split()))}


def scan(spark, texts, notices=NOTICES):
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, word long")
    found = licenses.find_notices(F.col("text"), licenses.corpus_order(df, notices), notices)
    return [r.found for r in df.select("doc_id", found.alias("found")).orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = [" ".join(rng.choices(["a", "B", "c", "d", "e", "f", "g", "h", "é", "xx", "yy"], k=rng.randint(1, 90))) for _ in range(200)]
    return made + [None, "", "a", "a,b\na--b A a B", "a b " * 20_000, "aéb a b"] + made[:3]


def test_equals_looking_at_every_block(spark, texts):
    out = scan(spark, texts)
    step = max(len(n.text.split()) for n in NOTICES)
    for text, found in zip(texts, out):
        assert found.n_words == len(words(text))
        for notice in NOTICES[:2]:
            assert sorted(n.start for n in found.notices if n.label == notice.label) == plain_phrases(text, notice)
        assert {n.label for n in found.notices} - {"ab", "aab"} == plain_labels(text, NOTICES, step)
        assert all(0 <= n.start < n.end <= found.n_words and 0 < n.contained <= 1 for n in found.notices)


def test_known_notices(spark):
    mit = next(n.text for n in licenses.NOTICES if n.label == "mit-text")
    filler = "some other words stand here " * 40
    out = scan(spark, [filler + mit.replace("hereby", "now").title() + " " + filler, filler,
                       "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0."],
               licenses.NOTICES)
    assert [{n.label for n in r.notices} for r in out] == [{"mit-text"}, set(), {"gpl", "gpl-3.0"}, {"cc-by", "cc-by-nc"}]
    assert out[0].notices[0].start <= 200 < out[0].notices[0].end


def test_empty_table(spark):
    assert scan(spark, []) == []
