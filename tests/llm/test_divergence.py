import random
import re
from collections import Counter, defaultdict

import numpy as np

from patrolstream.llm import divergence


def plain_audit(rows, min_documents, top):
    def lower(text):
        return "".join(c.lower() if c.isascii() else c for c in text)

    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[a-z\u0080-\U0010ffff]+", lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    out = []
    for lang, in_documents in spread.items():
        kept = [t for t, n in in_documents.items() if n >= min_documents]

        def shares(c):
            whole = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 5) // whole for t in kept}

        own = {s: shares(c) for (lg, s), c in counts.items() if lg == lang}
        all_of_it = shares(sum((c for (lg, _), c in counts.items() if lg == lang), Counter()))
        for s in own:
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in own if o != s]
            terms = [(t, own[s][t] - all_of_it[t]) for t in kept if counts[lang, s][t] and own[s][t] > all_of_it[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(out)


def invented_rows():
    rng = random.Random(3)
    rows = [(" ".join(rng.choices(["of", "THE", "Über", "x1y", "naïve", "a-b", "zu", "Q"], k=rng.randint(0, 30))),
             rng.choice(["en", "de"]), rng.choice(["hot", "hot", "hot", "b", "c", None])) for _ in range(300)]
    return rows + [(None, "en", "silent"), ("", None, None), ("rare", "fr", "a"), ("words", "fr", "b"), ("of " * 50_000, "en", "long")]


def audit(spark, rows, **settings):
    df = spark.createDataFrame([r + (1, 2) for r in rows], "text string, lang string, source string, n long, term long")
    return sorted(map(tuple, divergence.audit_sources(df, **settings).collect()))


def test_equals_plain_count(spark):
    rows = invented_rows()
    assert audit(spark, rows, min_documents=5, top_terms=3) == plain_audit(rows, 5, 3)


def test_blocks_of_terms_add_up(spark, monkeypatch):
    rows = invented_rows()
    monkeypatch.setattr(divergence, "POSTINGS_PER_BLOCK", 4)
    assert audit(spark, rows, min_documents=2, top_terms=50) == plain_audit(rows, 2, 50)


def test_empty_table(spark):
    assert audit(spark, []) == []


def test_share_is_exact_for_huge_counts(spark):
    n, total, terms = 87_654_321_987_654, 912_345_678_912_345, 1_234_567
    from pyspark.sql import functions as F
    got = spark.range(1).select(divergence.share(F.lit(n), F.lit(total), F.lit(terms))).first()[0]
    assert got == 1 + 10 ** 9 * (n + 5) // (total + 5 * terms)


def test_row_distances_without_terms():
    assert [list(r) for r in divergence.row_distances(*[np.zeros(0, np.int64)] * 3, np.array([1, 1]))] == [[0, 0], [0, 0]]
