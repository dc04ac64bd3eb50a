"""Finding license notices in texts by an exact set-similarity join.

A text is cut into overlapping blocks of words, a notice is a set of words. They match where the block
contains at least a given share of the notice's words. Words are ordered by how rare they are in the whole corpus.
A block that misses few of a notice's words must have one of its rarest ones, so only blocks with such a word
are looked at (prefix filter), and only if enough known words are in the block (length filter) and are left
after the first common one (positional filter). The filters lose no match.

Only the notices are sent to the tasks; they are a short list that the caller states.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstream.llm.words import LETTERS_AND_DIGITS, find_words, in_slices


@dataclass(frozen=True)
class Notice:
    """A license text. ``contained``: least share of its words in a block; ``phrase``: they must also stand in order, side by side."""
    label: str
    text: str
    contained: float = 0.8
    phrase: bool = False


# Short notices name licenses by one word or number, so they need all of their words.
NOTICES = (
    Notice("cc-by", "cc by", 1.0, phrase=True),
    Notice("gpl", "general public license", 1.0, phrase=True),
    Notice("reserved", "all rights reserved", 1.0, phrase=True),
    Notice("cc-by-nc", "licensed under cc by nc", 1.0),
    Notice("cc-by-sa", "licensed under cc by sa", 1.0),
    Notice("mit", "released under the mit license", 1.0),
    Notice("apache-2.0", "licensed under the apache license version 2 0", 1.0),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", 1.0),
    Notice("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                       "associated documentation files to deal in the software without restriction"),
    Notice("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted "
                       "provided that the following conditions are met"),
    Notice("apache-text", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Notice("gpl-text", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                       "general public license as published by the free software foundation"),
    Notice("no-warranty", "the software is provided as is without warranty of any kind express or implied including but not "
                          "limited to the warranties of merchantability"),
)
FOUND = "struct<n_words:long,notices:array<struct<label:string,start:long,end:long,contained:double>>>"


def notice_words(notice: Notice) -> list[str]:
    return re.findall("[0-9a-z\u0080-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in notice.text))


def corpus_order(documents: DataFrame, notices=NOTICES) -> list[str]:
    """The words of all notices, rarest in the corpus first (ties by name)."""
    known = sorted({w for n in notices for w in notice_words(n)})

    def count(batches):
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, texts in in_slices(batch.column(0)):
                codes = pc.index_in(find_words(texts, LETTERS_AND_DIGITS)[0], pa.array(known, pa.large_string())).drop_null()
                total += np.bincount(codes.to_numpy(), minlength=len(known))
        yield pa.RecordBatch.from_pydict({"word": known, "n": total})

    rows = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


class Matcher:
    """The join of one slice of texts with all notices. A block starts every ``step`` words and is twice as long,
    so each run of words as long as the longest notice is whole in the block where it starts."""

    def __init__(self, order: list[str], notices):
        self.order, self.notices = pa.array(order, pa.large_string()), notices
        code = {w: i for i, w in enumerate(order)}
        self.words = [[code[w] for w in notice_words(n)] for n in notices]
        self.sets = [np.unique(w) for w in self.words]
        self.needed = np.array([max(1, math.ceil(n.contained * len(s) - 1e-9)) for n, s in zip(notices, self.sets)])
        self.member = np.zeros((len(notices), len(order)), bool)
        self.prefix = np.zeros_like(self.member)
        for k, s in enumerate(self.sets):
            self.member[k, s] = True
            self.prefix[k, s[:len(s) - self.needed[k] + 1]] = True
        self.step = max(map(len, self.words), default=1)

    def match(self, texts: pa.Array):
        """Words of each text, and its matches: (row, notice, first word, end word, share of the notice's words)."""
        words, row = find_words(texts, LETTERS_AND_DIGITS)
        n_words = np.bincount(row, minlength=len(texts))
        codes = pc.index_in(words, self.order).fill_null(-1).to_numpy()
        at = np.flatnonzero(codes >= 0)
        number = at - (np.cumsum(n_words) - n_words)[row[at]]
        # Every known word is in the block that starts last before it and in the one before that.
        own = row[at] * (1 << 32) + number // self.step
        earlier = number >= self.step
        block = np.concatenate([own, own[earlier] - 1])
        place = np.concatenate([np.arange(len(at)), np.flatnonzero(earlier)])
        order = np.lexsort((codes[at][place], block))
        block, place = block[order], place[order]
        code = codes[at][place]
        new = np.r_[True, (block[1:] != block[:-1]) | (code[1:] != code[:-1])] if len(block) else np.zeros(0, bool)
        set_block, set_code = block[new], code[new]  # the blocks as sets, rarest word first
        begin = np.flatnonzero(np.r_[True, set_block[1:] != set_block[:-1]]) if len(set_block) else np.zeros(0, np.int64)
        size = np.diff(np.r_[begin, len(set_block)])
        of = np.repeat(np.arange(len(begin)), size)
        left = size[of] - (np.arange(len(of)) - begin[of])
        found = []
        for k, notice in enumerate(self.notices):
            hit = np.flatnonzero(self.prefix[k][set_code])
            hit = hit[np.r_[True, of[hit][1:] != of[hit][:-1]]] if len(hit) else hit  # the first common word of each block
            hit = hit[(size[of[hit]] >= self.needed[k]) & (left[hit] >= self.needed[k])]
            for b in of[hit]:
                members = self.member[k][set_code[begin[b]:begin[b] + size[b]]]
                if members.sum() >= self.needed[k]:
                    lo, hi = np.searchsorted(block, [set_block[begin[b]], set_block[begin[b]] + 1])
                    spots = np.sort(place[lo:hi][self.member[k][code[lo:hi]]])
                    found += self._located(k, notice, spots, codes[at], number, int(set_block[begin[b]]), members.sum())
        return n_words, found

    def _located(self, k, notice, spots, codes, number, block, common):
        row, start = block >> 32, (block & 0xFFFFFFFF) * self.step
        if not notice.phrase:
            return [(row, k, int(number[spots[0]]), int(number[spots[-1]]) + 1, common / len(self.sets[k]))]
        want, where = np.array(self.words[k]), {int(number[s]): int(codes[s]) for s in spots}
        return [(row, k, n, n + len(want), 1.0) for n in where if n < start + self.step
                and all(where.get(n + i) == w for i, w in enumerate(want))]


def find_notices(text: Column, order: list[str], notices=NOTICES) -> Column:
    """Number of words of each text, and its notices (label, start, end, contained), by notice and place; positions count words.

    A notice that two overlapping blocks hold is listed once, with its widest range. Phrases are listed at each
    place. Null and empty texts have no words.
    """
    matcher = Matcher(order, notices)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in in_slices(texts):
            n_words, found = matcher.match(part)
            rows = [[] for _ in range(len(part))]
            for row, k, start, end, contained in sorted(found):
                last = rows[row][-1] if rows[row] else None
                if last and last["label"] == notices[k].label and start < last["end"] and not notices[k].phrase:
                    last.update(end=max(end, last["end"]), contained=max(contained, last["contained"]))
                else:
                    rows[row].append({"label": notices[k].label, "start": start, "end": end, "contained": contained})
            out += [{"n_words": int(n), "notices": r} for n, r in zip(n_words, rows)]
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("notices", pa.list_(pa.struct([
            ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("contained", pa.float64())])))]))

    return find(text)
