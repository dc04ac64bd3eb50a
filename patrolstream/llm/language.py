"""Language identification with interpolated Kneser-Ney models of characters.

Texts are reduced to lower-case letters and single spaces. For each order from 1 to ``ORDER``
the n-grams of all languages share one sorted array of 64-bit hashes, with one probability per
language beside each; contexts have an array of back-off weights. Scoring looks the longest
n-grams up, and only what is missing goes on to the next shorter order. The language with the lowest
cross-entropy per character wins.

Two things are calibrated on texts that built no model: the temperature that turns differences
of entropy into a probability, and the entropy above which a text is unlike every known language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstream.llm.sampling import label_counts, sample_per_label

ORDER = 4
TEXTS_PER_LANGUAGE = 2000
UNDETERMINED = "und"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLOCK_CHARS = 500_000
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> str:
    """Lower-case letters with single spaces between; empty if the text has no letter."""
    kept = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return kept if any(map(str.isalpha, kept)) else ""


def _hashes(text: str) -> list[np.ndarray]:
    """For m = 0..ORDER, the hash of the m characters that end at each position after the padding."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    out = [np.zeros(len(codes), np.uint64)]
    for m in range(1, ORDER + 1):
        longer = codes.copy()
        longer[1:] += out[-1][:-1] * MULTIPLIER
        out.append(longer)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """Sorted n-gram and context hashes by order, with a column of values for each language."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    probabilities: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoffs: list[np.ndarray] = field(default_factory=list)
    unseen: float = 1e-6
    temperature: float = 0.1
    highest: np.ndarray | None = None

    def probability(self, order: int, grams: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
        """Per language, of the last character given the ``order - 1`` before it."""
        if order == 0:
            return np.full((len(grams[0]), len(self.languages)), self.unseen)
        at, found = _find(self.keys[order - 1], grams[order])
        out = self.probabilities[order - 1][at]
        missing = np.flatnonzero(~found)
        if len(missing):
            shorter = self.probability(order - 1, [g[missing] for g in grams], [b[missing] for b in before])
            ctx, known = _find(self.contexts[order - 1], before[order - 1][missing])
            out[missing] = np.where(known[:, None], self.backoffs[order - 1][ctx], 1.0) * shorter
        return out

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each non-empty reduced text under each language."""
        totals, start = np.zeros((len(texts), len(self.languages))), 0
        while start < len(texts):
            end, n = start, 0
            while end < len(texts) and (n == 0 or n + len(texts[end]) < BLOCK_CHARS):
                n, end = n + len(texts[end]), end + 1
            for i, piece in _pieces(texts, start, end):
                grams, before, bounds = _positions(piece)
                bits = -np.log2(self.probability(ORDER, grams, before))
                np.add.at(totals, i, np.add.reduceat(bits, bounds, axis=0))
            start = end
        return totals / np.array([len(t) + 1 for t in texts])[:, None]


def _pieces(texts: list[str], start: int, end: int):
    """Texts to score together; a text above the block size comes in overlapping pieces, so memory is bounded."""
    pad = " " * (ORDER - 1)
    if end - start > 1 or len(texts[start]) <= BLOCK_CHARS:
        yield np.arange(start, end), [pad + t + " " for t in texts[start:end]]
        return
    whole = pad + texts[start] + " "
    for at in range(0, len(whole) - len(pad), BLOCK_CHARS):
        yield np.array([start]), [whole[at:at + BLOCK_CHARS + len(pad)]]


def _scored(padded: list[str]) -> np.ndarray:
    """Marks the characters of the joined texts that come after each text's padding."""
    lengths = np.array([len(t) for t in padded])
    first = np.r_[0, np.cumsum(lengths)[:-1]]
    keep = np.ones(lengths.sum(), bool)
    for k in range(ORDER - 1):
        keep[first + k] = False
    return keep


def _hashes_of(grams: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Hashes at the last character of each n-gram, and at the one before it."""
    hashes = _hashes("".join(grams))
    last = np.arange(1, len(grams) + 1) * ORDER - 1
    return [h[last] for h in hashes], [h[last - 1] for h in hashes]


def _positions(padded: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashes at every position after each text's padding, those one position earlier, and where texts begin."""
    grams = _hashes("".join(padded))
    lengths = np.array([len(t) for t in padded])
    at = np.flatnonzero(_scored(padded))
    return [g[at] for g in grams], [g[at - 1] for g in grams], np.r_[0, np.cumsum(lengths - ORDER + 1)[:-1]]


def count_grams(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The distinct n-grams of ``ORDER`` characters in reduced, non-empty texts, and how often each occurs."""
    padded = [" " * (ORDER - 1) + t + " " for t in texts]
    grams, _, _ = _positions(padded)
    ends = np.flatnonzero(_scored(padded))
    _, first, counts = np.unique(grams[ORDER], return_index=True, return_counts=True)
    joined = "".join(padded)
    return [joined[e - ORDER + 1:e + 1] for e in ends[first].tolist()], counts


def train(counted: dict[str, tuple[list[str], np.ndarray]]) -> LanguageModel:
    """Kneser-Ney tables from each language's distinct longest n-grams and their counts."""
    model = LanguageModel(sorted(counted))
    distinct: list[list[tuple]] = []
    for language in model.languages:
        texts, counts = counted[language]
        grams, before = _hashes_of(texts)
        at = np.arange(len(texts))
        tables = []
        for m in range(ORDER, 0, -1):
            tables.append((grams[m][at], before[m - 1][at], grams[m - 1][at], counts))
            # A shorter n-gram counts once for each different character seen before it.
            _, first, counts = np.unique(grams[m - 1][at], return_index=True, return_counts=True)
            at = at[first]
        distinct.append(tables[::-1])
    characters = np.unique(np.concatenate([tables[0][0] for tables in distinct]))
    model.unseen = 1.0 / (len(characters) + 1)
    for m in range(1, ORDER + 1):
        own = [tables[m - 1] for tables in distinct]
        keys, first = np.unique(np.concatenate([t[0] for t in own]), return_index=True)
        context_of = np.concatenate([t[1] for t in own])[first]
        shorter_of = np.concatenate([t[2] for t in own])[first]
        contexts = np.unique(context_of)
        seen, backoff = np.zeros((len(keys), len(own))), np.ones((len(contexts), len(own)))
        for k, (key, context, _, counts) in enumerate(own):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            ctx = np.searchsorted(contexts, context)
            total = np.bincount(ctx, counts, len(contexts))
            has = total > 0
            backoff[has, k] = discount * np.bincount(ctx, minlength=len(contexts))[has] / total[has]
            seen[np.searchsorted(keys, key), k] = (counts - discount) / total[ctx]
        if m == 1:
            shorter = np.full((len(keys), len(own)), model.unseen)
        else:
            shorter = model.probabilities[m - 2][np.searchsorted(model.keys[m - 2], shorter_of)]
        model.keys.append(keys)
        model.probabilities.append(seen + backoff[np.searchsorted(contexts, context_of)] * shorter)
        model.contexts.append(contexts)
        model.backoffs.append(backoff)
    return model


def _shares(entropies: np.ndarray, temperature: float) -> np.ndarray:
    relative = np.exp(-(entropies - entropies.min(axis=1, keepdims=True)) / temperature)
    return relative / relative.sum(axis=1, keepdims=True)


def calibrate(model: LanguageModel, texts: dict[str, list[str]]) -> LanguageModel:
    """Set the temperature of the scores and each language's highest plausible entropy from unseen texts."""
    model.highest = np.full(len(model.languages), np.inf)
    if not any(texts.get(x) for x in model.languages):
        return model
    truth = np.concatenate([np.full(len(texts.get(x, [])), k) for k, x in enumerate(model.languages)]).astype(int)
    entropies = model.entropies([t for x in model.languages for t in texts.get(x, [])])
    choices = np.geomspace(0.02, 2.0, 25)
    loss = [-np.log(np.maximum(_shares(entropies, t)[np.arange(len(truth)), truth], 1e-6)).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(loss))])
    own = entropies[np.arange(len(truth)), truth]
    for k in np.unique(truth):
        model.highest[k] = 1.25 * np.quantile(own[truth == k], 0.99)
    return model


def _count_batches(batches):
    for rows in batches:
        rows = rows.assign(text=rows.text.map(letters_only))
        for lang, texts in rows[rows.text != ""].groupby("lang").text:
            for i in range(0, len(texts), 100):
                grams, counts = count_grams(texts.iloc[i:i + 100].tolist())
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


def fit_languages(documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``texts_per_language`` texts of each language; None if no text with letters has a language.

    ``documents``: doc_id, text, lang. About a fifth of the texts calibrates. N-grams of the others are
    counted on the executors; the distinct ones come to the driver.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    chosen = sample_per_label(labelled, "lang", "doc_id", texts_per_language, label_counts(labelled, "lang"))
    calibrates = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("calibrate")), F.lit(5)) == 0
    counted = (chosen.where(~calibrates).select("lang", "text").mapInPandas(_count_batches, "lang string, gram string, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return None
    model = train({x: (own.gram.tolist(), own.n.to_numpy()) for x, own in counted.groupby("lang")})
    held: dict[str, list[str]] = {}
    for r in chosen.where(calibrates).select("lang", "text").toLocalIterator():
        if reduced := letters_only(r.text):
            held.setdefault(r.lang, []).append(reduced)
    return calibrate(model, held)


def identify(texts, model: LanguageModel | None) -> pd.DataFrame:
    """Per text: lang_pred, score (probability of that language) and known (False: unlike every language learnt)."""
    out = pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "known": False})
    reduced = [letters_only(t) for t in texts]
    filled = [i for i, t in enumerate(reduced) if t] if model else []
    if filled:
        entropies = model.entropies([reduced[i] for i in filled])
        best = entropies.argmin(axis=1)
        out.loc[filled, "lang_pred"] = np.array(model.languages, dtype=object)[best]
        out.loc[filled, "score"] = _shares(entropies, model.temperature).max(axis=1)
        out.loc[filled, "known"] = entropies.min(axis=1) <= model.highest[best]
    return out


def language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of lang_pred, score and known. Null texts and texts without a letter are ``und`` with score 0."""
    @F.pandas_udf("lang_pred string, score double, known boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return identify(texts.tolist(), model)

    return predict(text)
