import hashlib
import random

import pytest

from patrolstream.llm import fingerprints as fp


def made_up_text(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubcdé", k=rng.randrange(2, 8))) for _ in range(n))


def test_choice_depends_on_the_k_mer_alone():
    text = made_up_text(1, 300)
    at, hashes = fp.syncmers(text)
    alone = [i for i in range(len(text) - fp.K + 1) if len(fp.syncmers(text[i:i + fp.K])[0])]
    assert at.tolist() == alone
    assert max(b - a for a, b in zip(alone, alone[1:])) <= fp.K - fp.S
    assert [int(fp.syncmers(text[i:i + fp.K])[1][0]) for i in alone] == hashes.tolist()


def test_fingerprint_keeps_positions_and_hashes():
    text = made_up_text(2, 200)
    at, hashes = fp.syncmers(text)
    assert [x.tolist() for x in fp.anchors(fp.text_fingerprint(text))] == [at.tolist(), hashes.tolist()]


def test_likeness_follows_the_shared_part():
    text, other = made_up_text(3, 600), made_up_text(4, 600)
    own = fp.text_fingerprint(text)
    assert fp.likeness(own, own) == 1
    assert fp.likeness(own, fp.text_fingerprint(other)) < 0.02
    assert 0.4 < fp.likeness(own, fp.text_fingerprint(fp.replace_second_half(text, other))) < 0.6
    assert fp.likeness(own, fp.text_fingerprint("Added. " + text[:900] + text[905:])) > 0.9
    assert fp.likeness("", own) == 0 and fp.likeness("", "") == 1
    assert 0 <= fp.likeness(fp.text_fingerprint("same " * 5000), fp.text_fingerprint("same " * 4000)) <= 1


@pytest.mark.parametrize("n", range(1, 121))
def test_texts_of_every_length_are_told_apart(n):
    for seed in range(20):
        rng = random.Random(seed)
        text, other = "".join(rng.choices("abcdefghijklm ", k=n)), "".join(rng.choices("nopqrstuvwxyz.", k=n))
        own = fp.text_fingerprint(text)
        assert own and len(fp.anchors(own)[0])
        assert fp.likeness(own, own) == 1
        assert fp.likeness(own, fp.text_fingerprint(other)) == 0
        edited = fp.likeness(own, fp.text_fingerprint(fp.replace_second_half(text, other)))
        assert edited > 0 if n >= 7 else edited in (0, 1)


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_next_document_is_found_across_ranges(spark, ranges):
    texts = {i * 3 - 20: made_up_text(i, i % 9 * 20) for i in range(60)} | {500: None, 501: "é", 502: "ab" * 60000}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, range string")
    out = {r.doc_id: r for r in fp.compare_with_next(df.repartition(4), ranges).collect()}
    order = sorted(texts, reverse=True)
    assert len(out) == len(order)
    for doc_id, follower in zip(order, order[1:] + order[:1]):
        text, after = texts[doc_id] or "", texts[follower] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert out[doc_id].n_chars == len(text)
        assert out[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert out[doc_id].edited_fingerprint == fp.text_fingerprint(edited)
        assert out[doc_id].near_next == fp.likeness(fp.text_fingerprint(text), fp.text_fingerprint(after))


def test_null_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "b"), (4, "c"), (4, "c"), (4, "d")]
    assert len(fp.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == 5
    assert len(fp.compare_with_next(spark.createDataFrame(rows[:2], "doc_id long, text string")).collect()) == 2
    assert fp.compare_with_next(spark.createDataFrame([], "doc_id long, text string")).collect() == []
