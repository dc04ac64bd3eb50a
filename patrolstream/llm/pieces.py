"""Encoding texts with a SentencePiece vocabulary, with the best N segmentations, and decoding them exactly.

Pieces never run across a space, so a text falls into units: spaces with the word after them, and
line breaks. All new units of one length are segmented together by a forward and a backward Viterbi pass
over their lattices; the best path through any edge off the best path gives the margin to the second best.

The N best segmentations of a whole text differ from the best one only in the N - 1 units with the smallest
margins. Those lattices are searched backwards with A-star, where the forward Viterbi scores say
exactly what the rest of a path is worth, so paths come out best first.

A vocabulary that stores merge ranks instead of log-probabilities is read by Zipf's law: -ln(rank + 2).
Characters that no piece covers become their UTF-8 bytes. Null texts have no pieces, and decode to empty text.
"""

from __future__ import annotations

import gc
import heapq
import math
import re
from dataclasses import dataclass, field
from itertools import chain, count

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
UNITS = re.compile(rf"\n|{SPACE}*[^\n{SPACE}]+|{SPACE}+")
LITERAL_MARK = "\n\n"  # stands for a space mark that the text itself has; no unit has two line breaks
REMEMBERED_UNITS = 300_000
BLOCK_CHARS = 2_000_000
SEGMENT_CELLS = 400_000  # characters whose lattices are searched at a time
LIKELY_BITS = 20  # leading bits of a hash that tell most other strings from pieces
_BASE = 0x9E3779B97F4A7C15
ENCODED = ("ids array<int>, score double, exact boolean, "
           "alternatives array<struct<score: double, changes: array<struct<start: int, length: int, ids: array<int>>>>>")


@dataclass
class Segmented:
    """Segmentations of many units: all ids end to end, and each unit's number of ids, score and margin to its second best."""

    ids: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    margins: np.ndarray

    def __post_init__(self):
        self.starts = np.cumsum(self.counts) - self.counts


def _joined(parts: list[Segmented]) -> Segmented:
    return Segmented(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("ids", "counts", "scores", "margins")))


def _runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + count]``, end to end."""
    shift = (starts - (np.cumsum(counts) - counts)).astype(np.int32)
    return values[np.repeat(shift, counts) + np.arange(counts.sum(), dtype=np.int32)]


@dataclass
class Vocabulary:
    """Pieces with their ids and scores, and the ids of the 256 bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    byte_score: float
    places: dict = field(default_factory=dict)  # of remembered units in ``segmented``
    searched: dict = field(default_factory=dict)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        hashes = np.array([_hash(p) for p in self.pieces] or [0], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.scores = np.array([s for _, s in self.pieces.values()] or [-np.inf])[order]
        self.numbers = np.array([i for i, _ in self.pieces.values()] or [-1])[order]
        self.likely = np.zeros(1 << LIKELY_BITS, bool)
        self.likely[self.hashes >> np.uint64(64 - LIKELY_BITS)] = True
        self.segmented = Segmented(np.zeros(0, np.int32), np.zeros(0, int), np.zeros(0), np.zeros(0))
        spelled = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()}
        spelled |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        own = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.bytes, self.n_bytes = np.frombuffer(b"".join(own), np.uint8), np.array(list(map(len, own)))
        self.first_byte = np.cumsum(self.n_bytes) - self.n_bytes

    def __getstate__(self):
        return self.pieces, self.byte_ids, self.byte_score

    def __setstate__(self, state):
        self.__init__(*state)

    def ids(self, piece: str) -> list[int]:
        known = self.pieces.get(piece)
        return [known[0]] if known else [self.byte_ids[b] for b in piece.replace(SPACE, " ").encode("utf-8", "replace")]


def _hash(piece: str) -> int:
    value = 0
    for c in piece:
        value = (value * _BASE + ord(c) + 1) % 2 ** 64
    return value


def load_vocabulary(path: str) -> Vocabulary:
    """Read a model file with byte fallback whose pieces have the space mark only in front."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = range(model.get_piece_size())
    if not any(map(model.is_byte, size)):
        raise ValueError("the vocabulary has no byte pieces, so it cannot encode every text")
    own = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    texts = [model.id_to_piece(i) for i in own]
    if any("\n" in t or " " in t or SPACE in t.lstrip(SPACE) for t in texts):
        raise ValueError("pieces run across spaces or lines")
    scores = [model.get_score(i) for i in own]
    if all(s == round(s) for s in scores):
        scores = [-math.log(-s + 2) for s in scores]
    by_byte = {model.id_to_piece(i): i for i in size if model.is_byte(i)}
    return Vocabulary(dict(zip(texts, zip(own, scores))), [by_byte[f"<0x{b:02X}>"] for b in range(256)], min(scores) - 10)


def _edges(units: list[str], vocabulary: Vocabulary) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """For units of one length: scores of the pieces of each width at each start, -inf where there is none, and their ids."""
    n = len(units[0])
    codes = np.frombuffer("".join(units).encode("utf-32-le", "replace"), np.uint32).reshape(-1, n).astype(np.uint64) + np.uint64(1)
    hashes, out = np.zeros_like(codes), {}
    numbers = {}
    for width in range(1, min(n, vocabulary.longest) + 1):
        hashes = hashes[:, :n - width + 1] * np.uint64(_BASE) + codes[:, width - 1:]
        row, start = np.nonzero(vocabulary.likely[hashes >> np.uint64(64 - LIKELY_BITS)])
        likely = hashes[row, start]
        at = np.minimum(np.searchsorted(vocabulary.hashes, likely), len(vocabulary.hashes) - 1)
        known = vocabulary.hashes[at] == likely
        row, start, at = row[known], start[known], at[known]
        out[width], numbers[width] = np.full(hashes.T.shape, -np.inf), np.full(hashes.T.shape, -1)
        out[width][start, row], numbers[width][start, row] = vocabulary.scores[at], vocabulary.numbers[at]
    code = codes.T - np.uint64(1)
    size = 1 + (code >= 0x80).astype(int) + ((code >= 0x800) & (code != ord(SPACE))) + (code >= 0x10000) - (code == ord(SPACE))
    out[1] = np.where(np.isneginf(out[1]), size * vocabulary.byte_score, out[1])
    return out, numbers


def segment(units: list[str], vocabulary: Vocabulary) -> Segmented:
    """The best segmentations of units that have the same length."""
    n, (edges, numbers) = len(units[0]), _edges(units, vocabulary)
    forward, backward = np.full((2, n + 1, len(units)), -np.inf)
    forward[0], backward[n] = 0.0, 0.0
    chosen = np.zeros((n + 1, len(units)), int)
    for end in range(1, n + 1):
        for width in range(1, min(end, len(edges)) + 1):
            score = forward[end - width] + edges[width][end - width]
            np.copyto(chosen[end], width, where=score > forward[end])
            np.maximum(forward[end], score, out=forward[end])
    for start in range(n - 1, -1, -1):
        for width in range(1, min(n - start, len(edges)) + 1):
            np.maximum(backward[start], backward[start + width] + edges[width][start], out=backward[start])
    rows, end = np.arange(len(units)), np.full(len(units), n)
    used, path = np.zeros((n + 1, len(units)), int), np.full((n, len(units)), -2)
    while len(rows):
        width = chosen[end[rows], rows]
        end[rows] -= width
        used[end[rows], rows] = width
        for w in np.unique(width):
            own = rows[width == w]
            path[end[own], own] = numbers[w][end[own], own]
        rows = rows[end[rows] > 0]
    second = np.full(len(units), -np.inf)
    for width, scores in edges.items():
        for start in range(n - width + 1):
            through = forward[start] + scores[start] + backward[start + width]
            np.maximum(second, np.where(used[start] == width, -np.inf, through), out=second)
    best = forward[n]
    path = path.T
    ids, counts = path[path != -2].astype(np.int32), (path != -2).sum(axis=1)
    if (ids == -1).any():  # characters without a piece become their bytes
        text = "".join(units)
        spelled = [vocabulary.ids(text[i]) for i in np.flatnonzero(path == -1).tolist()]
        sizes = np.ones(len(ids), int)
        sizes[ids == -1] = list(map(len, spelled))
        counts = np.add.reduceat(sizes, np.cumsum(counts) - counts)
        ids = np.repeat(ids, sizes)
        ids[ids == -1] = list(chain.from_iterable(spelled))
    return Segmented(ids, counts, best, best - second)


def best_paths(unit: str, n: int, vocabulary: Vocabulary) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of one unit, best first, as (score, ids)."""
    def score(start: int, end: int) -> float | None:
        piece = unit[start:end]
        if piece in vocabulary.pieces:
            return vocabulary.pieces[piece][1]
        return len(vocabulary.ids(piece)) * vocabulary.byte_score if end - start == 1 else None

    into = [[(s, v) for s in range(max(0, e - vocabulary.longest), e) if (v := score(s, e)) is not None] for e in range(len(unit) + 1)]
    forward = [0.0]
    for end in range(1, len(unit) + 1):
        forward.append(max(forward[s] + v for s, v in into[end]))
    order, visits = count(), [0] * (len(unit) + 1)
    queue, found = [(-forward[-1], len(unit), next(order), 0.0, None)], []
    while queue and len(found) < n:
        _, at, _, done, path = heapq.heappop(queue)
        visits[at] += 1
        if visits[at] > n:  # n better ways to go on from here are known
            continue
        if at == 0:
            ids = []
            while path:
                start, end, path = path
                ids += vocabulary.ids(unit[start:end])
            found.append((done, ids))
            continue
        for start, value in into[at]:
            heapq.heappush(queue, (-(forward[start] + value + done), start, next(order), done + value, (start, at, path)))
    return found


def split_units(text: str) -> list[str]:
    """Units with spaces as space marks."""
    if SPACE not in text:
        return UNITS.findall(SPACE + text.replace(" ", SPACE))
    first, *others = [UNITS.findall(part.replace(" ", SPACE)) for part in (" " + text).split(SPACE)]
    return first + [u for units in others for u in (LITERAL_MARK, *units)]


def _learn(units: set[str], vocabulary: Vocabulary) -> None:
    """Segment units that are not remembered yet. What is remembered has a fixed size and only saves time."""
    known, parts = vocabulary.places, [vocabulary.segmented]
    if len(known) > REMEMBERED_UNITS:
        known.clear()
        vocabulary.searched.clear()
        parts = []
    if LITERAL_MARK not in known:
        known[LITERAL_MARK] = len(known)
        mark = [vocabulary.byte_ids[b] for b in SPACE.encode()]
        parts.append(Segmented(np.array(mark, np.int32), np.array([3]), np.array([3 * vocabulary.byte_score]), np.array([np.inf])))
    by_length: dict[int, list[str]] = {}
    for u in units:
        if u not in known:
            by_length.setdefault(len(u), []).append(u)
    for length, own in by_length.items():
        step = max(1, SEGMENT_CELLS // length)
        for i in range(0, len(own), step):
            parts.append(segment(own[i:i + step], vocabulary))
        known.update(zip(own, range(len(known), len(known) + len(own))))
    vocabulary.segmented = _joined(parts)


def _alternatives(units: list[str], best: Segmented, n: int, vocabulary: Vocabulary) -> list[dict]:
    """The second to n-th best segmentation, as changes to the ids of the best one."""
    doubtful = np.argsort(best.margins, kind="stable")[:n - 1]
    combined: list[tuple[float, list]] = [(0.0, [])]
    for k in sorted(i for i in doubtful.tolist() if np.isfinite(best.margins[i])):
        paths = vocabulary.searched.get((units[k], n))
        if paths is None:
            paths = vocabulary.searched[units[k], n] = best_paths(units[k], n, vocabulary)
        start, length = int(best.starts[k]), int(best.counts[k])
        used = best.ids[start:start + length].tolist()
        options = [(0.0, [])] + [(s - paths[0][0], [{"start": start, "length": length, "ids": ids}])
                                 for s, ids in paths if ids != used]
        combined = heapq.nlargest(n, ((a + b, x + y) for a, x in combined for b, y in options), key=lambda c: c[0])
    total = float(best.scores.sum())
    return [{"score": total + loss, "changes": changes} for loss, changes in combined if changes]


def encode_texts(texts: list[str | None], n: int, vocabulary: Vocabulary) -> pd.DataFrame:
    """Best segmentation of each text, whether decoding gives the text back, and the ``n - 1`` next segmentations."""
    collects = gc.isenabled()
    gc.disable()  # nothing here refers to itself, and looking for such things takes a quarter of the time
    try:
        return _encode(texts, n, vocabulary)
    finally:
        if collects:
            gc.enable()


def _encode(texts: list[str | None], n: int, vocabulary: Vocabulary) -> pd.DataFrame:
    out, start = [], 0
    while start < len(texts):
        units, size = [], 0
        while start + len(units) < len(texts) and size < BLOCK_CHARS:
            text = texts[start + len(units)]
            units.append(split_units(text) if text else [])
            size += len(text or "")
        _learn(set(chain.from_iterable(units)), vocabulary)
        for text, own in zip(texts[start:], units):
            at, known = np.fromiter(map(vocabulary.places.__getitem__, own), int, len(own)), vocabulary.segmented
            best = Segmented(_runs(known.ids, known.starts[at], known.counts[at]), known.counts[at], known.scores[at], known.margins[at])
            others = _alternatives(own, best, n, vocabulary) if n > 1 else []
            out.append((best.ids, float(best.scores.sum()), decode_ids(best.ids, vocabulary) == (text or ""), others))
        start += len(units)
    return pd.DataFrame(out, columns=["ids", "score", "exact", "alternatives"])


def decode_ids(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that was encoded."""
    return _runs(vocabulary.bytes, vocabulary.first_byte[ids], vocabulary.n_bytes[ids]).tobytes().decode("utf-8", "replace")[1:]


def encode(text: Column, vocabulary: Vocabulary, n: int = 1) -> Column:
    """A struct of ids, score, exact (decoding gives the text back) and alternatives, ``n - 1`` at most."""
    @F.pandas_udf(ENCODED)
    def run(texts: pd.Series) -> pd.DataFrame:
        return encode_texts(texts.tolist(), n, vocabulary)

    return run(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    @F.pandas_udf("string")
    def run(encoded: pd.Series) -> pd.Series:
        return encoded.map(lambda x: decode_ids(x, vocabulary), na_action="ignore")

    return run(ids)
