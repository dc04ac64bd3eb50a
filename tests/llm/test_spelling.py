import itertools
import random
from collections import Counter

from patrolstream.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(occurrences, min_length, min_count, ratio):
    n = {w: c for w, c in Counter(w for w in occurrences if w).items() if len(w) >= min_length and c >= min_count}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    best = {w: min(near[w], key=lambda o: (-n[o], o)) for w in n if near[w]}
    form = {w: o for w, o in best.items() if n[o] >= ratio * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return sorted(out)


def groups(spark, occurrences, **settings):
    df = spark.createDataFrame([(w, i) for i, w in enumerate(occurrences)], "word string, n long")
    return sorted(map(tuple, spelling.group_variants(df, **settings).collect()))


def test_equals_comparing_all_words(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abéß", k=rng.randint(3, 6))) for _ in range(250)]
    occurrences = [w for w in words for _ in range(rng.choice([1, 2, 5, 30, 90, 800]))]
    for settings in ({"min_length": 3, "min_count": 1, "ratio": 2}, {"min_length": 4, "min_count": 2, "ratio": 10}):
        assert groups(spark, occurrences, **settings) == plain_groups(occurrences, **settings)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb", "aabbbbb", "abbbbbb"]
    out = groups(spark, [w for i, w in enumerate(chain) for _ in range(2 * 3 ** i)], ratio=3)
    assert {r[0]: r[2] for r in out} == dict.fromkeys(chain, "abbbbbb")


def test_odd_words_and_empty_table(spark):
    odd = [None, None, "", "", "x" * 20_000, "x" * 20_000, "x" * 19_999, "x" * 19_999, "😀" * 7, "😀" * 7, "😀" * 8, "😀" * 8, "once-seen"]
    assert groups(spark, odd) == plain_groups(odd, 7, 2, 10)
    assert groups(spark, []) == []


def test_words_one_edit_apart_share_a_signature():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(150)]
    roles, keys = spelling.signature_keys(words)
    for i, j in itertools.permutations(range(len(words)), 2):
        if one_edit(words[i], words[j]) and len(words[i]) >= len(words[j]):
            mine, theirs = (0, 0) if len(words[i]) == len(words[j]) else (1, 2)
            assert set(keys[i, roles == mine]) & set(keys[j, roles == theirs])
