import random

import numpy as np
import pytest
import xxhash

from patrolstream.llm import simhash
from tests.llm.test_components import brute


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", ["", " \n ", "One", "one two", "A bé C\td", "x y z " * 40, "É é straße ONE two three four"])
def test_fingerprint_counts_bits(text):
    assert simhash.text_fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


def test_words_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    near = [set(row[row >= 0].tolist()) for row in simhash.nearby_codewords(words)]
    assert {len(x) for x in near} <= {1, 6}
    for bit in range(23):
        other = simhash.nearby_codewords(words ^ (1 << bit))
        assert all(a & set(b.tolist()) for a, b in zip(near, other))


def close_fingerprints(seed, n):
    """Random fingerprints with copies that differ in 0 to 5 bits."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 6])):
            changed = base
            for bit in rng.sample(range(64), rng.randrange(0, 6)):
                changed ^= 1 << bit
            out.append(changed)
    return out + [0, 0, 7, (1 << 64) - 1]


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("block", [simhash.BLOCK_MEMBERS, 1])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_MEMBERS", block)
    monkeypatch.setattr(simhash, "SAMPLE_SHARE", 64 if block > 1 else 1)
    values = close_fingerprints(4, 150)
    ids = random.Random(9).sample(range(10 ** 6), len(values))
    links = [(i, i) for i in ids]
    links += [(ids[i], ids[j]) for i in range(len(ids)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
    rows = [(i, signed(v), 1) for i, v in zip(ids, values)]
    df = spark.createDataFrame([*rows, (5000000, None, 1)], "doc_id long, fingerprint long, component_id int")
    out = {r.doc_id: r.component_id for r in simhash.near_duplicates(df).collect()}
    assert out == brute(links) | {5000000: 5000000}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, fingerprint long")).collect() == []
