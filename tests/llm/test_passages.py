import random

import numpy as np
import pytest

from patrolstream.llm import passages


def brute(rows):
    """Remaining bytes per row, by looking every string up in a dictionary."""
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        rank = passages.LAST if doc_id is None else doc_id
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(rank, first.get(data[i:i + 50], rank))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < (passages.LAST if doc_id is None else doc_id):
                gone[i:i + 50] = True
        spans = sum(1 for i in range(len(data)) if gone[i] and (i == 0 or not gone[i - 1]))
        out.append((doc_id, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return sorted(out, key=repr)


def made_up_rows(seed):
    rng = random.Random(seed)

    def words(n):
        return " ".join("".join(rng.choices("abé", k=rng.randrange(2, 6))) for _ in range(n))

    shared = [words(k) for k in (9, 12, 14, 40, 200)]
    rows = []
    for i in range(150):
        parts = [rng.choice(shared)[rng.randrange(0, 12):] if rng.random() < 0.5 else words(rng.randrange(1, 30)) for _ in range(4)]
        rows.append((rng.randrange(10 ** 6), " ".join(parts)))
    rows += [(5, None), (6, ""), (7, "x" * 49), (8, "x" * 50), (9, "x" * 700), (10, "y" + "x" * 49), (11, "ab" * 300), (12, "ba" * 30)]
    rows += [(2 * 10 ** 6, rows[3][1]), (2 * 10 ** 6, rows[3][1]), (2 * 10 ** 6, rows[4][1] + words(20)), (None, rows[5][1]), (None, words(30))]
    return rows


@pytest.mark.parametrize("seed, at_once", [(1, passages.CONTEXTS_AT_ONCE), (2, 8)])
def test_matches_brute_force(spark, monkeypatch, seed, at_once):
    monkeypatch.setattr(passages, "CONTEXTS_AT_ONCE", at_once)
    rows = made_up_rows(seed)
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int").repartition(5)
    out = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.remove_repeats(df).collect()]
    assert sorted(out, key=repr) == brute(rows)


def test_prefix_classes():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 99, 3000).astype(np.uint8)
    text[2000:2600] = text[100:700]
    text[1500] = text[-1] = passages.OUTSIDE
    classes = passages.equal_prefix_classes(text, 11)
    seen = {}
    for i in range(len(text) - 11):
        part = text[i:i + 11].tobytes()
        if b"\xff" not in part:
            assert seen.setdefault(part, classes[i]) == classes[i]
    assert len(set(seen.values())) == len(seen)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeats(df, digest=True).collect() == []


def test_a_passage_of_most_documents_does_not_gather(spark):
    """Documents of one task settle a common line among themselves; its bucket gets few places and contexts."""
    line = "All texts of this collection end with one and the same long line, whatever else they say. " * 2
    texts = [f"{i} " * 20 + line for i in range(500)]
    asked = next(passages._ask(4)([{"row": np.arange(500), "text": texts}]))
    hashes = asked[asked["hashes"].notna()]
    anchors = sum(len(passages.anchors(t.encode())[0]) for t in texts)
    places = passages._unpack(asked["places"], np.int32)
    assert len(places) == anchors
    _, counts = np.unique(passages._unpack(hashes["hashes"], np.uint32), return_counts=True)
    assert counts.max() < 20
    contexts = np.array([list(line.encode()[:passages.CONTEXT])] * 500, np.uint8)
    assert passages._has_earlier(contexts, np.arange(500)).sum() == 499
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.remove_repeats(df).collect()]
    assert sorted(out, key=repr) == brute(list(enumerate(texts)))


def test_anchors_travel_document_by_document():
    rng = np.random.default_rng(3)
    texts = ["".join(map(chr, rng.integers(97, 123, 2000))) for _ in range(300)]  # made-up letters
    rows = rng.integers(-2**62, 2**62, len(texts))
    asked = next(passages._ask(4)([{"row": rows, "text": texts}]))
    sent = passages._unpack(asked["rows"], np.int64)
    assert (sent[1:] != sent[:-1]).sum() < 4 * len(texts)
    assert asked["rows"].map(len).sum() < 2 * len(sent)
