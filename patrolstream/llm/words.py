"""Words of texts, cut out of whole Arrow columns at once.

A word is a maximal run of bytes that a table keeps; the table also lower-cases A-Z. As the bytes of
a character outside ASCII are all 128 or more, tables that keep all of these never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 8 << 20


def byte_table(kept: str) -> np.ndarray:
    """The lower-cased byte for every byte of a word, 0 for all others: ``kept`` and every byte outside ASCII."""
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    for c in kept:
        table[ord(c)] = ord(c.lower())
    return table


LETTERS = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
LETTERS_AND_DIGITS = byte_table("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def in_slices(texts: pa.Array, max_bytes: int = BYTES_AT_ONCE) -> Iterator[tuple[int, pa.Array]]:
    """The column in slices of about ``max_bytes`` (a longer text has its own), each with its first row. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def find_words(texts: pa.Array, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of a slice in order, and the row that each is from."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    mapped = table[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = mapped != 0
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    edges = ends[(ends > 0) & (ends < len(data))]
    first[edges] |= inside[edges]  # a word never goes on in the next text
    begin = np.flatnonzero(first)
    goes_on = inside[1:].copy()
    goes_on[:-1] &= ~first[1:]
    sizes = np.flatnonzero(inside[:-1] & ~goes_on) + 1 - begin
    kept = mapped[inside[:-1]]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(kept))
    return words, np.searchsorted(ends, begin, "right") - 1
