import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolstream.llm import language


def made_up_texts(letters, seed, n):
    rng = random.Random(seed)
    syllables = ["".join(rng.choices(letters, k=2)) for _ in range(9)]
    return [" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(12)) for _ in range(n)]


TEXTS = {"aa": made_up_texts("abcde", 1, 30), "bb": made_up_texts("cdefg", 2, 30)}
COUNTED = {x: language.count_grams(own) for x, own in TEXTS.items()}


class Plain:
    """The same smoothing written with dictionaries and recursion."""

    def __init__(self, texts, unseen):
        self.counts = {m: Counter() for m in range(1, language.ORDER + 1)}
        self.unseen = unseen
        for t in texts:
            padded = " " * (language.ORDER - 1) + t + " "
            for i in range(language.ORDER, len(padded) + 1):
                self.counts[language.ORDER][padded[i - language.ORDER:i]] += 1
        for m in range(language.ORDER - 1, 0, -1):
            self.counts[m] = Counter(g[1:] for g in self.counts[m + 1])
        self.total = {m: defaultdict(int) for m in self.counts}
        self.kinds = {m: Counter(g[:-1] for g in c) for m, c in self.counts.items()}
        for m, c in self.counts.items():
            for g, n in c.items():
                self.total[m][g[:-1]] += n
        self.discount = {}
        for m, c in self.counts.items():
            once, twice = (sum(v == k for v in c.values()) for k in (1, 2))
            self.discount[m] = once / (once + 2 * twice) if once and twice else 0.5

    def p(self, gram):
        m = len(gram)
        if m == 0:
            return self.unseen
        total, d = self.total[m][gram[:-1]], self.discount[m]
        if not total:
            return self.p(gram[1:])
        n = self.counts[m].get(gram, 0)
        return (n - d if n else 0) / total + d * self.kinds[m][gram[:-1]] / total * self.p(gram[1:])

    def entropy(self, text):
        padded = " " * (language.ORDER - 1) + text + " "
        ends = range(language.ORDER, len(padded) + 1)
        return -sum(math.log2(self.p(padded[i - language.ORDER:i])) for i in ends) / len(ends)


def test_entropies_match_plain_kneser_ney():
    model = language.train(COUNTED)
    probes = ["abcd ede", "gfgf", "zzz abc", TEXTS["aa"][3], TEXTS["bb"][4]]
    want = [[Plain(TEXTS[x], model.unseen).entropy(t) for x in model.languages] for t in probes]
    assert np.allclose(model.entropies(probes), want)


def test_long_texts_are_scored_whole_in_pieces(monkeypatch):
    model = language.train(COUNTED)
    texts = [" ".join(TEXTS["aa"]), "abc", " ".join(TEXTS["bb"])]
    want = model.entropies(texts)
    monkeypatch.setattr(language, "BLOCK_CHARS", 97)
    assert np.allclose(model.entropies(texts), want)


def test_fit_and_identify(spark):
    rows = [(i, t, x, "kept") for x, own in TEXTS.items() for i, t in enumerate(own)]
    rows += [(100, None, "aa", ""), (101, "no label", None, ""), (102, "123", "cc", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.fit_languages(df)
    assert model.languages == ["aa", "bb"]
    new = made_up_texts("abcde", 1, 60)[30:]
    assert set(language.identify(new, model).lang_pred) == {"aa"}
    assert not language.identify(["qxzj wvyk qqzz xxjj"], model).known[0]
    odd = spark.createDataFrame([(None,), ("",), ("12 - 3",), ("ab " * 400000,)], "text string")
    out = [r[0] for r in odd.select(language.language(F.col("text"), model)).collect()]
    assert [r.lang_pred for r in out] == ["und", "und", "und", "aa"]
    assert out[0].score == 0 and 0.5 < out[3].score <= 1


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(df)
    assert model is None
    assert language.identify(["text"], model).lang_pred[0] == pytest.approx("und")
