"""Document fingerprints from closed syncmers.

A k-mer of characters is a closed syncmer if the smallest hash among its inner substrings of length s
belongs to the first or the last of them. Whether a k-mer is chosen depends on nothing outside it,
so an edit changes only the anchors it touches, and at most k - s k-mers in a row go unchosen.

The fingerprint is a string of anchors in text order, six characters each: the distance from the
anchor before (one base-32 digit) and a hash (five). Two fingerprints are compared by position:
equal anchors count if they are shifted about as far as most others.

A text of 2k - s characters or more always has an anchor. A shorter one may have none; then it gets one, the hash of the
whole text. Texts under twice that length also list all their substrings of ``FINE`` characters, after a hyphen.
Two such texts are compared by these, so that an equal half is found even if it is shorter than k: in texts of 7
characters or more.

Null counts as empty text. Only empty text has an empty fingerprint.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K = 19
S = 4
WINDOW = K - S + 1  # a power of two
FINE = 4
SHORT = 2 * (2 * K - S)  # from here on, each half of a text has an anchor
DRIFT = 78  # characters by which the shift of equal anchors may differ in any text
_DIGITS = np.frombuffer(b"0123456789abcdefghijklmnopqrstuv", np.uint8)
_VALUES = np.zeros(256, np.int64)
_VALUES[_DIGITS] = np.arange(32)
_MULTIPLIERS = {1: 0x9E3779B97F4A7C15, 2: 0xC2B2AE3D27D4EB4F, 4: 0x165667B19E3779F9, 8: 0xD6E8FEB86659FD93, 16: 0xA0761D6478BD642F}


def _widened(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of substrings twice as long."""
    wide = hashes[:-width] * np.uint64(_MULTIPLIERS[width]) + hashes[width:]
    return wide ^ (wide >> np.uint64(29))


def _hashes(text: str) -> dict[int, np.ndarray]:
    """Hashes of all substrings of 1, 2, 4, 8 and 16 characters, as far as the text is long enough."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    by_width = {1: (codes + np.uint64(1)) * np.uint64(_MULTIPLIERS[1])}
    for width in (1, 2, 4, 8):
        if len(codes) < 2 * width:
            break
        by_width[2 * width] = _widened(by_width[width], width)
    return by_width


def _folded(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(_MULTIPLIERS[1]) >> np.uint64(39)).astype(np.int64)


def _chosen(by_width: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    inner = by_width[S]
    least, width = inner, 1
    while width < WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    n = len(by_width[1]) - K + 1
    at = np.flatnonzero((inner[:n] == least[:n]) | (inner[WINDOW - 1:WINDOW - 1 + n] == least[:n]))
    return at, _folded((by_width[16][at] * np.uint64(_MULTIPLIERS[2])) ^ by_width[4][at + K - 4])


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 25-bit hashes of the closed syncmers of a text of at least ``K`` characters."""
    return _chosen(_hashes(text))


def _written(at: np.ndarray, hashes: np.ndarray) -> str:
    digits = np.empty((len(at), 6), np.int64)
    digits[:, 0] = np.diff(at, prepend=0)
    for i in range(5):
        digits[:, 5 - i] = hashes >> (5 * i) & 31
    return _DIGITS[digits].tobytes().decode("ascii")


def text_fingerprint(text: str | None) -> str:
    if not text:
        return ""
    by_width = _hashes(text)
    at, hashes = _chosen(by_width) if len(text) >= K else ((), ())
    if not len(at):
        digest = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()
        at, hashes = np.array([0]), np.array([int.from_bytes(digest, "little") >> 39])
    if not FINE <= len(text) < SHORT:
        return _written(at, hashes)
    fine = _folded(by_width[FINE])
    return _written(at, hashes) + "-" + _written(np.arange(len(fine)), fine)


def anchors(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes stored in a fingerprint, without the list of a short text."""
    digits = _VALUES[np.frombuffer(fingerprint.partition("-")[0].encode("ascii"), np.uint8)].reshape(-1, 6)
    return np.cumsum(digits[:, 0]), digits[:, 1:] @ (32 ** np.arange(4, -1, -1))


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """Hashes made distinct: the first, second, ... occurrence of a value differ."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    place = np.arange(len(hashes)) - np.repeat(first, np.diff(np.r_[first, len(hashes)]))
    out = np.empty(len(hashes), np.int64)
    out[order] = ranked | place << 25
    return out


def likeness(a: str, b: str) -> float:
    """Share of anchors that two fingerprints have in common at matching positions, from 0 to 1."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    fine_a, fine_b = a.partition("-")[2], b.partition("-")[2]
    if fine_a and fine_b:
        a, b = fine_a, fine_b
    (at_a, hash_a), (at_b, hash_b) = anchors(a), anchors(b)
    _, in_a, in_b = np.intersect1d(_numbered(hash_a), _numbered(hash_b), assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    shift = at_b[in_b] - at_a[in_a]
    near = np.abs(shift - np.median(shift)) <= DRIFT + max(at_a[-1], at_b[-1]) // 10
    return 2.0 * float(near.sum()) / (len(at_a) + len(at_b))


def replace_second_half(text: str, donor: str) -> str:
    """The last half of the characters, rounded down, replaced by as many from the donor's start (or all it has)."""
    half = len(text) // 2
    return text[:len(text) - half] + donor[:half]


def _compare_neighbours(batches):
    """Rows sorted by (range, ahead, order); each text is compared with the next one and its own edited form."""
    current, waiting, first, done = None, None, None, False

    def compared(row, follower):
        doc_id, text, own = row
        edited = replace_second_half(text, follower[1])
        changed = text_fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), own, changed,
                likeness(own, changed), likeness(own, follower[2]))

    for batch in batches:
        out = []
        for part, ahead, doc_id, text in zip(batch["range"], batch["ahead"], batch["doc_id"], batch["text"]):
            if part != current:
                if waiting is not None:
                    out.append(compared(waiting, first))
                current, waiting, first, done = part, None, None, False
            if done:
                continue
            row = (doc_id, text, text_fingerprint(text))
            if waiting is not None:
                out.append(compared(waiting, row))
            waiting, done = (None, True) if ahead else (row, False)
            first = first or row
        yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                         "near_edited", "near_next"]).astype({"doc_id": "Int64"})
    if waiting is not None:
        yield pd.DataFrame([compared(waiting, first)], columns=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                                                "edited_fingerprint", "near_edited", "near_next"]
                           ).astype({"doc_id": "Int64"})


def compare_with_next(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text, its edited form and the next text in descending doc_id, and compare them.

    The edited form has its second half replaced by the start of the next text; after the last text
    comes the first. ``documents``: doc_id (whole number), text. Texts move once: they are dealt out by
    ranges of doc_id that begin at a doc_id that exists, and the first text of a range also goes to the range before
    it. Null doc_ids come last; equal doc_ids are ordered by a hash of the text.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / n) for i in range(1, n + 1)])
    starts = rows.agg(F.percentile_approx("doc_id", shares, F.lit(100 * n)).alias("s"), F.max("doc_id").alias("m")).first()
    starts = np.unique(np.array([*(starts.s or []), *([] if starts.m is None else [starts.m])], dtype=np.int64))[::-1]

    @F.pandas_udf("array<struct<range:int,ahead:boolean>>")
    def placed(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        values = ids.fillna(0).astype("int64").to_numpy()
        own = np.where(known & (len(starts) > 0), np.searchsorted(-starts, -values, side="right") - 1, max(0, len(starts) - 1))
        opens = known & (starts[own] == values) if len(starts) else known
        return pd.Series([[{"range": r, "ahead": False}] + ([{"range": (r - 1) % len(starts), "ahead": True}] if o else [])
                          for r, o in zip(own.tolist(), opens.tolist())])

    dealt = rows.withColumn("place", F.explode(placed(F.col("doc_id")))).select("place.*", "doc_id", "text")
    order = ["range", "ahead", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), "text"]
    return dealt.repartition(n, "range").sortWithinPartitions(*order).mapInPandas(
        _compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double")
