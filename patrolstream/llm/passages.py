"""Removing passages that an earlier document already has, byte for byte.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a document with a smaller doc_id.

1. Every such string contains an anchor: the smallest hash among its ``GRAM``-byte substrings. Anchors are
   dealt out by hash, and those found in one document only are dropped.
2. The bytes around each remaining anchor, enough for every string that contains it, meet in the
   task of the anchor's bucket. There the Burrows-Wheeler transform of the collected contexts is built.
   Starting from intervals that share no byte, the intervals are extended backwards by one byte at a
   time, which yields the lengths of common prefixes in increasing order; at ``LENGTH`` it stops. What is still
   together is equal, and the smallest doc_id of each such class decides.
3. Each document gets back where repeated strings start, and the bytes they cover are cut out.

A passage that very many documents share does not gather in one task: documents dealt to one task settle most of it
among themselves. Of an anchor, only two places go on to its bucket, and of equal contexts only those with the
smallest doc_id. What is settled travels by block of documents.

Texts are read as UTF-8 (null: empty). Documents with equal doc_id do not remove from each other; a null
doc_id counts as larger than all others. Data moves as packed arrays, one row per block of documents and bucket,
and both times that texts are dealt out by block, the same shuffle serves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 19
WINDOW = LENGTH - GRAM + 1  # substrings to choose an anchor from: a power of two
BEFORE = LENGTH - GRAM
CONTEXT = BEFORE + LENGTH
OUTSIDE = 0xFF  # never part of UTF-8
BYTES_PER_BLOCK = 16_000_000
BYTES_AT_ONCE = 8_000_000
CONTEXTS_AT_ONCE = 4096
LAST = np.iinfo(np.int64).max
_MULTIPLIERS = {1: 0x9E3779B97F4A7C15, 2: 0xC2B2AE3D27D4EB4F, 4: 0x165667B19E3779F9, 8: 0xD6E8FEB86659FD93}


def _sliding(values: np.ndarray, best) -> np.ndarray:
    width = 1
    while width < WINDOW:
        values = best(values[:-width], values[width:])
        width *= 2
    return values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the substrings that are smallest in some window."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    wide = {1: (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(_MULTIPLIERS[1])}
    for width in (1, 2, 4, 8):
        joined = wide[width][:-width] * np.uint64(_MULTIPLIERS[width]) + wide[width][width:]
        wide[2 * width] = joined ^ (joined >> np.uint64(31))
    n = len(data) - GRAM + 1
    hashes = (wide[16][:n] * np.uint64(_MULTIPLIERS[2])) ^ wide[4][GRAM - 4:GRAM - 4 + n]
    hashes = hashes * np.uint64(_MULTIPLIERS[1])
    hashes ^= hashes >> np.uint64(32)
    smallest = _sliding(hashes, np.minimum)
    around = np.zeros(WINDOW - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([around, smallest, around]), np.maximum) == hashes)
    return at, hashes[at]


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array; first bytes of all numbers, then second ones, and so on, as those are alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(column: pd.Series, kind) -> np.ndarray:
    """All arrays of a column, one after the other."""
    reader, size = zstandard.ZstdDecompressor(), np.dtype(kind).itemsize
    planes = [np.frombuffer(reader.decompress(b), np.uint8).reshape(size, -1) for b in column]
    return np.concatenate([np.ascontiguousarray(p.T).ravel() for p in planes] or [np.zeros(0, np.uint8)]).view(kind)


def _split(keys: np.ndarray, *arrays: np.ndarray):
    """(key, rows of each array with that key), keys ascending."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
    for s, e in zip(starts, [*starts[1:], len(keys)]):
        yield int(keys[s]), *[a[order[s:e]] for a in arrays]


def _ask(buckets: int):
    """Anchors of all texts, packed by bucket; without hashes and by block where other texts of the batch have the anchor."""
    def packed(parts):
        rows, at, hashes = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((rows, hashes))
        at, by_hash, owners = at.astype(np.int32), hashes[order], rows[order]
        opens = np.r_[True, by_hash[1:] != by_hash[:-1]]
        closes = np.r_[opens[1:], True]
        group = np.cumsum(opens) - 1
        # One place in the first and one in the last document of the batch tell others that the anchor is shared.
        settled = (owners[opens] != owners[closes])[group] & ~opens & ~closes
        # Anchors travel document by document: equal row numbers side by side take almost no space.
        asked, known = np.sort(order[~settled]), np.sort(order[settled])
        asked = _split((hashes[asked] >> np.uint64(32)) % np.uint64(buckets), hashes[asked], rows[asked], at[asked])
        known = _split(rows[known] % buckets, rows[known], at[known])
        return pd.DataFrame([(b, _pack(h.astype(np.uint32)), _pack(r), _pack(p)) for b, h, r, p in asked]
                            + [(b, None, _pack(r), _pack(p)) for b, r, p in known], columns=["bucket", "hashes", "rows", "places"])

    def run(batches):
        parts, size = [], 0
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                data = text.encode("utf-8", "replace")
                at, hashes = anchors(data)
                if len(at):
                    parts.append((np.full(len(at), row, np.int64), at, hashes))
                    size += len(data)
                if size >= BYTES_AT_ONCE:
                    yield packed(parts)
                    parts, size = [], 0
        if parts:
            yield packed(parts)

    return run


def _shared(blocks: int):
    """Anchors of one bucket that several documents have, packed by block of documents."""
    def run(asked: pd.DataFrame) -> pd.DataFrame:
        known, asked = asked[asked["hashes"].isna()], asked[asked["hashes"].notna()]
        hashes, rows, places = (_unpack(asked["hashes"], np.uint32), _unpack(asked["rows"], np.int64), _unpack(asked["places"], np.int32))
        order = np.argsort(hashes, kind="stable")
        opens = np.r_[True, hashes[order][1:] != hashes[order][:-1]][:len(order)]
        group = np.cumsum(opens) - 1
        first = rows[order][opens]
        several = np.bincount(group, rows[order] != first[group]) > 0
        chosen = np.sort(order[several[group]])
        found = pd.DataFrame([(b, _pack(r), _pack(p)) for b, r, p in _split(rows[chosen] % blocks, rows[chosen], places[chosen])],
                             columns=["block", "rows", "places"])
        return pd.concat([found, known.rename(columns={"bucket": "block"})[["block", "rows", "places"]]])

    return run


def _by_row(rows: np.ndarray, *arrays: np.ndarray) -> dict:
    return {row: own for row, *own in _split(rows, *arrays)}


def _hashed(strings: np.ndarray) -> np.ndarray:
    """A number for each row of bytes."""
    n, width = strings.shape
    words = np.zeros((n, -(-width // 8) * 8), np.uint8)
    words[:, :width] = strings
    total = np.zeros(n, np.uint64)
    for word in words.view(np.uint64).T:
        total = (total ^ word) * np.uint64(_MULTIPLIERS[1])
        total ^= total >> np.uint64(29)
    return total


def _whole(contexts: np.ndarray) -> np.ndarray:
    """For each context, which of its ``WINDOW`` strings lie inside the document."""
    filled = np.cumsum(np.c_[np.zeros(len(contexts), int), contexts != OUTSIDE], axis=1)
    return filled[:, LENGTH:LENGTH + WINDOW] - filled[:, :WINDOW] == LENGTH


def _bits(starts: np.ndarray) -> np.ndarray:
    return starts @ np.left_shift(np.uint32(1), np.arange(WINDOW, dtype=np.uint32))


def _has_earlier(contexts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Which contexts also stand, as a whole, beside a smaller rank."""
    hashes = _hashed(contexts)
    order = np.lexsort((ranks, hashes))
    opens = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
    first = np.empty(len(order), np.int64)
    first[order] = order[opens][np.cumsum(opens) - 1]
    later = np.flatnonzero(ranks > ranks[first])
    found = np.zeros(len(order), bool)
    found[later] = (contexts[later] == contexts[first[later]]).all(axis=1)
    return found


def _contexts(buckets: int):
    """The bytes around the shared anchors of a block's documents, packed by bucket.

    Contexts that an earlier document of the block has too are settled: all their strings are repeated.
    """
    columns = ["bucket", "rows", "ranks", "places", "bytes", "starts"]

    def run(documents: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        wanted = _by_row(_unpack(answers["rows"], np.int64), _unpack(answers["places"], np.int32))
        reach, parts = np.arange(-BEFORE, LENGTH), []
        for row, rank, text in documents.drop_duplicates("row")[["row", "rank", "text"]].itertuples(index=False):
            if row in wanted:
                places, = wanted[row]
                edge = np.full(LENGTH, OUTSIDE, np.uint8)
                padded = np.concatenate([edge, np.frombuffer(text.encode("utf-8", "replace"), np.uint8), edge])
                parts.append((np.full(len(places), row), np.full(len(places), rank), places, padded[places[:, None] + LENGTH + reach]))
        if not parts:
            return pd.DataFrame({c: [] for c in columns})
        rows, ranks, places, contexts = (np.concatenate(x) for x in zip(*parts))
        settled = _has_earlier(contexts, ranks)
        starts = _bits(_whole(contexts[settled]))
        known = (int(documents["block"].iloc[0]), _pack(rows[settled]), None, _pack(places[settled]), None, _pack(starts))
        rows, ranks, places, contexts = (x[~settled] for x in (rows, ranks, places, contexts))
        keys = (_hashed(contexts[:, BEFORE:LENGTH]) >> np.uint64(20)) % np.uint64(buckets)
        return pd.DataFrame([(b, *[_pack(a) for a in own], None) for b, *own in _split(keys, rows, ranks, places, contexts)]
                            + [known] * bool(len(starts)), columns=columns)

    return run


def equal_prefix_classes(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Number the positions of a text so that two have one number if the next ``length`` (at most 64) bytes are equal.

    ``text`` must end in ``OUTSIDE``; positions whose next bytes include that value have no defined number.
    """
    padded = np.concatenate([text, np.full(64, OUTSIDE, np.uint8)]).astype(np.uint64)
    rank = np.zeros(len(text), np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | padded[i:i + len(text)]
    for width in (8, 16, 32):  # order by the first 8 bytes, then 16, 32 and 64
        _, rank = np.unique(rank, return_inverse=True)
        follower = np.r_[rank[width:], np.full(min(width, len(text)), len(text))].astype(np.uint64)
        rank = rank.astype(np.uint64) << np.uint64(32) | follower
    suffixes = np.argsort(rank, kind="stable")
    transform = text[suffixes - 1]
    # Row r of the suffix order begins with the byte transform[previous[r]] and goes on as the suffix of that row.
    previous = np.argsort(transform, kind="stable")
    common = np.full(len(text), length)
    common[0] = 0
    common[1:][transform[previous][1:] != transform[previous][:-1]] = 0
    together = np.flatnonzero(common)
    for n in range(1, length):
        interval = np.cumsum(common < n)
        apart = interval[previous[together]] != interval[previous[together - 1]]
        common[together[apart]] = n
        together = together[~apart]
        if not len(together):
            break
    classes = np.empty(len(text), np.int64)
    classes[suffixes] = np.cumsum(common < length)
    return classes


def _earliest(contexts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For different contexts with their smallest ranks: the smallest rank that has each of the ``WINDOW`` strings."""
    text = np.concatenate([contexts, np.full((len(contexts), 1), OUTSIDE, np.uint8)], axis=1)
    classes = equal_prefix_classes(text.ravel()).reshape(text.shape)[:, :WINDOW]
    least = np.full(classes.max() + 1, LAST)
    np.minimum.at(least, classes.ravel(), np.repeat(ranks, WINDOW))
    return least[classes]


def _decide(blocks: int):
    """Where the strings start that a smaller rank also has: a bit for each start in each context."""
    def run(parts: pd.DataFrame) -> pd.DataFrame:
        known, parts = parts[parts["starts"].notna()], parts[parts["starts"].isna()]
        known = known.rename(columns={"bucket": "block"})[["block", "rows", "places", "starts"]]
        if parts.empty:
            return known
        rows, ranks, places = (_unpack(parts["rows"], np.int64), _unpack(parts["ranks"], np.int64), _unpack(parts["places"], np.int32))
        contexts = _unpack(parts["bytes"], np.uint8).reshape(-1, CONTEXT)
        # The anchor's own bytes come first, so that contexts of one anchor are neighbours in the order.
        keyed = np.ascontiguousarray(np.concatenate([contexts[:, BEFORE:LENGTH], contexts], axis=1))
        _, first, which = np.unique(keyed.view(f"V{keyed.shape[1]}").ravel(), return_index=True, return_inverse=True)
        distinct, least = contexts[first], np.full(len(first), LAST)
        np.minimum.at(least, which, ranks)
        gram = distinct[:, BEFORE:LENGTH]
        opens = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]).any(axis=1)])
        earliest = np.repeat(least[:, None], WINDOW, axis=1)
        sizes = np.diff(np.r_[opens, len(distinct)])
        varied = np.flatnonzero(np.repeat(sizes > 1, sizes))  # an anchor with one context needs no comparison
        ends = np.cumsum(sizes[sizes > 1])
        start = 0
        while start < len(varied):
            end = ends[min(np.searchsorted(ends, start + CONTEXTS_AT_ONCE), len(ends) - 1)]
            some = varied[start:end]
            earliest[some] = _earliest(distinct[some], least[some])
            start = end
        whole = _whole(distinct)
        repeated = np.zeros(len(rows), np.uint32)
        for i in range(0, len(rows), 100_000):
            w = which[i:i + 100_000]
            repeated[i:i + 100_000] = _bits((earliest[w] < ranks[i:i + 100_000, None]) & whole[w])
        found = np.flatnonzero(repeated)
        decided = pd.DataFrame([(b, _pack(r), _pack(p), _pack(m)) for b, r, p, m in
                                _split(rows[found] % blocks, rows[found], places[found], repeated[found])],
                               columns=["block", "rows", "places", "starts"])
        return pd.concat([decided, known])

    return run


def covered(size: int, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks the bytes under the strings that start where the bits say, counted from ``BEFORE`` bytes before each place."""
    begin = np.zeros(size + 1, np.int64)
    for bit in range(WINDOW):
        begin[places[starts >> np.uint32(bit) & 1 == 1] - BEFORE + bit] = 1
    running = np.cumsum(begin)
    return running[:size] > np.r_[np.zeros(min(LENGTH, size), np.int64), running[:max(0, size - LENGTH)]]


def _cut(documents: pd.DataFrame, removals: pd.DataFrame) -> pd.DataFrame:
    found = _by_row(_unpack(removals["rows"], np.int64), _unpack(removals["places"], np.int32), _unpack(removals["starts"], np.uint32))
    out = []
    for doc_id, row, text in documents[["doc_id", "row", "text"]].itertuples(index=False):
        data = text.encode("utf-8", "replace")
        removed = covered(len(data), *found[row]) if row in found else np.zeros(len(data), bool)
        kept = np.frombuffer(data, np.uint8)[~removed].tobytes() if row in found else data
        out.append((doc_id, len(data), int(removed.sum()), int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum()), kept))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def _digest(cut):
    def run(documents: pd.DataFrame, removals: pd.DataFrame) -> pd.DataFrame:
        out = cut(documents, removals)
        return out.assign(kept_sha256=out["kept"].map(lambda b: hashlib.sha256(b).hexdigest())).drop(columns="kept")

    return run


def remove_repeats(documents: DataFrame, digest: bool = False) -> DataFrame:
    """Cut every string of ``LENGTH`` bytes that an earlier document has out of each document.

    ``documents``: doc_id (whole number), text. Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and
    ``kept``, the remaining bytes, or with ``digest`` their SHA-256 instead.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BYTES_PER_BLOCK))
    dealt = rows.withColumn("rank", F.coalesce("doc_id", F.lit(LAST))).withColumn("block", F.pmod("row", F.lit(n))).groupBy("block")
    asked = rows.select("row", "text").mapInPandas(_ask(n), "bucket long, hashes binary, rows binary, places binary")
    answers = asked.groupBy("bucket").applyInPandas(_shared(n), "block long, rows binary, places binary")
    contexts = dealt.cogroup(answers.groupBy("block")).applyInPandas(
        _contexts(n), "bucket long, rows binary, ranks binary, places binary, bytes binary, starts binary")
    removals = contexts.groupBy("bucket").applyInPandas(_decide(n), "block long, rows binary, places binary, starts binary")
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, "
    return dealt.cogroup(removals.groupBy("block")).applyInPandas(
        _digest(_cut) if digest else _cut, result + ("kept_sha256 string" if digest else "kept binary"))
