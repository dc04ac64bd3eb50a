import os
import random

import pytest
from pyspark.sql import functions as F

from patrolstream.llm import pieces

SMALL = pieces.Vocabulary({p: (300 + i, s) for i, (p, s) in enumerate({
    "▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.9, "ba": -4.0, "aba": -5.7, "▁ab": -4.2, "bb": -4.9}.items())},
    list(range(256)), -20.0)


def all_segmentations(text, vocabulary):
    """Every way to cut a text into pieces, or bytes where no piece has the character, best first."""
    text = text.replace(" ", pieces.SPACE)
    ways = {len(text): [(0.0, ())]}
    for start in range(len(text) - 1, -1, -1):
        ways[start] = []
        for end in range(start + 1, len(text) + 1):
            piece = text[start:end]
            known = vocabulary.pieces.get(piece)
            if known or end == start + 1:
                ids = vocabulary.ids(piece)
                score = known[1] if known else len(ids) * vocabulary.byte_score
                ways[start] += [(score + s, (*ids, *rest)) for s, rest in ways[end]]
    return sorted(ways[0], reverse=True)


def applied(ids, changes):
    ids = list(ids)
    for c in sorted(changes, key=lambda c: -c["start"]):
        ids[c["start"]:c["start"] + c["length"]] = c["ids"]
    return tuple(ids)


@pytest.mark.parametrize("n", [1, 2, 5])
def test_best_segmentations_match_enumeration(n):
    rng = random.Random(n)
    texts = ["".join(rng.choices("aab b", k=rng.randrange(1, 11))) for _ in range(60)] + ["aé ba", "\nab\n"]
    out = pieces.encode_texts(texts, n, SMALL)
    for text, ids, score, others in zip(texts, out.ids, out.score, out.alternatives):
        want = all_segmentations(" " + text, SMALL)
        assert score == pytest.approx(want[0][0])
        assert [o["score"] for o in others] == pytest.approx([s for s, _ in want[1:n]])
        by_ids = {w: s for s, w in want}
        got = [(tuple(ids.tolist()), score)] + [(applied(ids, o["changes"]), o["score"]) for o in others]
        assert len({g for g, _ in got}) == len(got)
        assert all(by_ids[g] == pytest.approx(s) for g, s in got)


def test_round_trip_with_a_public_vocabulary(spark):
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "  two  spaces ", "line\n\n breaks\r\n", "▁ mark ▁▁", "naïve \U0001F600 日本語", "nul\0 byte",
             "word " * 30000, "x" * 20000, "same", "same"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    encoded = df.select("doc_id", "text", pieces.encode(F.col("text"), vocabulary, 2).alias("e"))
    out = encoded.select("text", "e.ids", pieces.decode(F.col("e.ids"), vocabulary).alias("back")).collect()
    assert [r.back for r in out] == [t or "" for t in texts]
    assert out[0].ids == [] and len(out[8].ids) < 61000
