"""Text quality by compression: which labelled collection describes a text in fewer bytes?

Two zstandard dictionaries are built from good and from bad labelled texts. A text is cut into
chunks, each compressed with both; good text needs fewer bytes with the good dictionary. The
difference, normalised by the total, is turned into a probability by logistic regression on
labelled texts that built neither dictionary. How far the text compresses at all is the second
input, because endless repetition looks alike to both dictionaries.

Null and empty texts get the share of good texts among the labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstream.llm.sampling import label_counts, sample_per_label

CHUNK_BYTES = 1024
DICTIONARY_BYTES = 112_640
LEVEL = 3
TEXTS_PER_LABEL = 3000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries, logistic weights (constant, difference, compressed share) and the share of good texts."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]
    prior: float


def _chunks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    prepared = zstandard.ZstdCompressionDict(dictionary)
    prepared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=prepared, write_content_size=False, write_dict_id=False)


def compressed_features(texts, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: 1, normalised size difference (positive: closer to good) and compressed share of its bytes."""
    as_good, as_bad = _compressor(good), _compressor(bad)
    out = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        chunks = _chunks(text)
        g = sum(len(as_good.compress(c)) for c in chunks)
        b = sum(len(as_bad.compress(c)) for c in chunks)
        out[i] = 1.0, (b - g) / (b + g), min(b, g) / sum(map(len, chunks))
    return out


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the plain text where there is too little to train one."""
    samples = [c for t in texts for c in _chunks(t)]
    size = min(DICTIONARY_BYTES, max(256, sum(map(len, samples)) // 10))
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weighted logistic regression by Newton steps."""
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    z, w = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        gradient = z.T @ (weight * (p - y)) + ridge * w
        curvature = (z * (weight * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w / scale


def fit_from_texts(good: list[str], bad: list[str], prior: float) -> QualityModel:
    """Every second text builds the dictionaries, the others calibrate the score."""
    good, bad = [t for t in good if t], [t for t in bad if t]
    if not good or not bad:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0), prior)
    dictionaries = _dictionary(good[::2]), _dictionary(bad[::2])
    good, bad = good[1::2] or good, bad[1::2] or bad
    x = compressed_features(good + bad, *dictionaries)
    y = np.r_[np.ones(len(good)), np.zeros(len(bad))]
    weight = np.where(y == 1, prior / len(good), (1 - prior) / len(bad))
    return QualityModel(*dictionaries, tuple(_fit_logistic(x, y, weight * len(y)).tolist()), prior)


def fit_quality(documents: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> QualityModel:
    """Fit on about ``texts_per_label`` texts of each class.

    ``documents``: doc_id, text. ``labels``: doc_id, quality (1 good, 0 bad; null rows are ignored).
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = label_counts(labels, "quality")
    chosen = sample_per_label(labels, "quality", "doc_id", texts_per_label, counts)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(
        F.col("text").isNotNull()).select("doc_id", "quality", "text").collect()
    rows.sort(key=lambda r: (str(r.doc_id), r.text))
    prior = counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5
    return fit_from_texts([r.text for r in rows if r.quality == 1], [r.text for r in rows if r.quality == 0], prior)


def score_texts(texts, model: QualityModel) -> np.ndarray:
    """Probability that each text is good."""
    scores = np.full(len(texts), float(model.prior))
    known = [i for i, t in enumerate(texts) if t] if model.good else []
    if known:
        x = compressed_features([texts[i] for i in known], model.good, model.bad)
        scores[known] = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
    return scores


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score as a column, from 0 (bad) to 1 (good)."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts.tolist(), model))

    return score(text)
