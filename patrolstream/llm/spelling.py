"""Grouping spelling variants: rare words that are one letter away from a much more frequent one.

Words are compared as multisets of letters, that is as binary vectors with one place for every letter and
repetition. One replaced letter changes two places, one inserted letter changes one. The letters are dealt into parts. As
the changed places lie in at most two parts, the letters of the other parts are equal: each choice of parts to
leave out gives one signature, and words with an equal signature meet in a join (partition and enumerate). The
edit distance of each such pair is then checked, so the result is exact.

For words of equal length, the letters before and after the middle count as different places. That keeps
words with the same letters in another order apart, and one of the halves is always equal.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstream.session import ensure_checkpoint_dir

HALF_PARTS = 3
WORD_PARTS = 5
SAME, LONGER, SHORTER = 0, 1, 2
KEYS = "array<struct<role:int,key:long>>"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers (splitmix64)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signature_keys(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of each word, as roles and a row of keys for every word.

    Words that differ by one replaced letter share a ``SAME`` key. If one has an extra letter, its ``LONGER`` key
    equals a ``SHORTER`` key of the other. A multiset is kept as the sum of its letters' numbers.
    """
    size = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), size)
    late = (np.arange(len(letters)) - (np.cumsum(size) - size)[word] >= size[word] // 2).astype(np.int64)

    def sums(places: np.ndarray, parts: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros((len(words), n), np.uint64)
        np.add.at(out, (word, parts), _mixed(places))
        return out

    halves = sums(letters * 2 + late + (1 << 32), late * HALF_PARTS + letters % HALF_PARTS, 2 * HALF_PARTS)
    whole = sums(letters, letters % WORD_PARTS, WORD_PARTS)
    roles, keys = [], []

    def add(role: int, longest: np.ndarray, left_out: int, rest: np.ndarray) -> None:
        roles.append(role)
        keys.append(_mixed(rest + _mixed(longest * 64 + left_out)))

    for half in (0, 1):
        for n, gone in enumerate(combinations(range(HALF_PARTS), 2)):
            add(SAME, size, 10 * half + n, halves.sum(1) - halves[:, [half * HALF_PARTS + g for g in gone]].sum(1))
    for gone in range(WORD_PARTS):
        for role, longest in ((LONGER, size), (SHORTER, size + 1)):
            add(role, longest, 30 + gone, whole.sum(1) - whole[:, gone])
    return np.array(roles, np.int32), np.stack(keys, axis=1).astype(np.int64) if keys else np.zeros((0, 0), np.int64)


def signatures(word: Column) -> Column:
    @F.pandas_udf(KEYS)
    def make(words: pd.Series) -> pd.Series:
        roles, keys = signature_keys(words.tolist())
        return pd.Series([[{"role": r, "key": k} for r, k in zip(roles.tolist(), row)] for row in keys.tolist()])

    return make(word)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n; words distinct) one edit apart, in both directions: word, other, other_n."""
    keyed = words.select("word", "n", F.explode(signatures(F.col("word"))).alias("s")).select("word", "n", "s.*")
    a = keyed.where(F.col("role") != SHORTER).alias("a")
    b = keyed.where(F.col("role") != LONGER).alias("b")
    near = (F.col("a.key") == F.col("b.key")) & ((F.col("a.role") == LONGER) | (F.col("a.word") < F.col("b.word"))) & (
        F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, near).select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()
    return pairs.select("word", "other", "other_n").unionByName(
        pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def follow_forms(forms: DataFrame, most_steps: int) -> DataFrame:
    """The last word that each word (word, form) reaches through at most ``most_steps`` forms: word, root."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, most_steps)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def group_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word with the more frequent word that it is most likely a variant of.

    ``occurrences``: one row for every occurrence of a ``word``; nulls do not count. Words are kept from ``min_length``
    code points and ``min_count`` occurrences. ``form`` is the most frequent word one edit away (ties: the first in
    code-point order), if it occurs at least ``ratio`` times as often. ``root`` is the last word on the way from form to form.
    Returns word, form, root, n, n_near (words one edit away), form_n.
    """
    if ratio < 2:
        raise ValueError("a form has to be at least twice as frequent, or forms could go in circles")
    ensure_checkpoint_dir(occurrences.sparkSession)
    words = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_count).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    grouped = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")).checkpoint()
    most = words.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(grouped.where("form is not null").select("word", "form"), int(math.log(most, ratio)) + 1)
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
