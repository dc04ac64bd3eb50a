"""Near-duplicate texts by SimHash, searched with the binary Golay code.

A 64-bit fingerprint is cut into three segments of at most 23 bits. The Golay code covers all
23-bit words: each lies within three bits of exactly one codeword. Every word gets the codewords
within four bits as keys, its nearest one and up to five more, and any two words that differ in
at most one bit share a key. If two fingerprints differ in at most three bits, at least two of
the three segments differ in at most one, so the pair meets under a key made of two segments'
codewords. The differing bits are then counted, and what links is merged into groups.

Equal fingerprints are searched once. Keys that very many different fingerprints share are cut into
blocks, and every pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstream.llm.components import connected_components, merge_groups
from patrolstream.operators.small import join_small
from patrolstream.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the (23, 12) Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
BLOCK_MEMBERS = 4096
SAMPLE_SHARE = 64
_HASHES_AT_ONCE = 65_536


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64 bits as a signed integer: each set where over half of the shingles' XXH64 have it set.

    Only A-Z is lower-cased. A text with fewer words is one shingle; one without words gives zero.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    ends = ends[min(words, len(tokens)) - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(ends), _HASHES_AT_ONCE):
        some = ends[i:i + _HASHES_AT_ONCE]
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[i:i + len(some)].tolist(), some)],
                          dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(ends), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a long column; null text counts as empty."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_fingerprint(t, words)).astype("int64")

    return compute(F.coalesce(text, F.lit("")))


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 23 single bits, and per remainder the (at most six) error patterns of up to four bits.

    The pattern of least weight comes first; where it has under three bits, no other has under five.
    """
    single = np.array([_remainder(1 << i) for i in range(23)])
    patterns: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in combinations(range(23), weight):
            rest = int(np.bitwise_xor.reduce(single[list(bits)])) if bits else 0
            patterns.setdefault(rest, []).append(sum(1 << b for b in bits))
    table = np.full((2048, 6), -1)
    for rest, found in patterns.items():
        table[rest, :len(found)] = found
    return single, table


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """For 23-bit words, the 12-bit indices of the codewords within four bits; -1 fills the rows up."""
    single, table = _golay_tables()
    rest = np.zeros(len(words), np.int64)
    for i in range(23):
        rest ^= (words >> i & 1) * single[i]
    errors = table[rest]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) arrays: pairs of segments with every combination of their nearby codewords."""
    unsigned = fingerprints.view(np.uint64)
    codes = [nearby_codewords((unsigned >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64)) for at, n in SEGMENTS]
    rows, keys = [], []
    for pair, (a, b) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        first, second = codes[a][:, :, None], codes[b][:, None, :]
        at = np.nonzero((first >= 0) & (second >= 0))
        rows.append(at[0])
        keys.append(((pair << 24) | (first << 12) | second)[at])
    return np.concatenate(rows), np.concatenate(keys)


def _emit_keys(batches):
    for batch in batches:
        for i in range(0, len(batch), 5000):
            values = batch["fingerprint"].to_numpy()[i:i + 5000]
            rows, keys = search_keys(values)
            yield pd.DataFrame({"key": keys, "fingerprint": values[rows]})


def link_sorted(group: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by group, the smallest row linked to each, directly or not, inside its group."""
    root = np.arange(len(values))
    left = np.arange(len(values) - 1)
    step = 1
    while len(left):
        left = left[group[left] == group[left + step]]
        close = left[np.bitwise_count(values[left] ^ values[left + step]) <= max_bits]
        root = merge_groups(root, close, close + step)
        step += 1
        left = left[left + step < len(values)]
    return root


def _link_batches(max_bits: int):
    """Batches of rows sorted by (key, tile); a group that runs on into the next batch waits for it."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        group = (rows["key"].diff().ne(0) | rows["tile"].diff().ne(0)).cumsum().to_numpy()
        values = rows["fingerprint"].to_numpy()
        root = link_sorted(group, values.view(np.uint64), max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]}).drop_duplicates()

    def run(batches):
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = (batch["key"] == batch["key"].iloc[-1]) & (batch["tile"] == batch["tile"].iloc[-1])
            if last.all() and (not waiting or (waiting[-1]["key"].iloc[-1], waiting[-1]["tile"].iloc[-1])
                               == (batch["key"].iloc[0], batch["tile"].iloc[0])):
                waiting.append(batch)
                continue
            yield links(pd.concat([*waiting, batch[~last]]))
            waiting = [batch[last]]
        if waiting:
            yield links(pd.concat(waiting))

    return run


def _in_tiles(keyed: DataFrame, distinct: DataFrame) -> DataFrame:
    """Add ``tile``: 0, or for crowded keys each pair of blocks that the fingerprint's block belongs to.

    A sample finds the crowded keys. It decides only how the work is cut, never what is compared.
    """
    sampled = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(SAMPLE_SHARE)) == 0)
    crowded = (sampled.mapInPandas(_emit_keys, "key long, fingerprint long").groupBy("key").count()
               .where(F.col("count") * SAMPLE_SHARE > 2 * BLOCK_MEMBERS)
               .select("key", F.ceil(F.col("count") * SAMPLE_SHARE / BLOCK_MEMBERS).cast("int").alias("blocks"))).checkpoint()
    if crowded.isEmpty():
        return keyed.withColumn("tile", F.lit(0).cast("long"))
    cut = join_small(keyed, crowded, ["key"]).withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("block")), F.col("blocks"))
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (
        F.least(own, other.cast("long")) * F.col("blocks") + F.greatest(own, other.cast("long"))))
    return cut.select("key", "fingerprint", F.explode(tiles).alias("tile"))


def near_duplicates(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits, directly or in a chain.

    ``fingerprints``: doc_id, fingerprint (long). Adds component_id, the smallest doc_id of the group.
    Null fingerprints link with nothing; empty tables stay empty.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the search finds pairs of up to {MAX_BITS} differing bits")
    ensure_checkpoint_dir(fingerprints.sparkSession)
    rows = fingerprints.select("doc_id", "fingerprint").checkpoint()
    distinct = rows.where("fingerprint is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    keyed = distinct.select("fingerprint").mapInPandas(_emit_keys, "key long, fingerprint long")
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _in_tiles(keyed, distinct.select("fingerprint")).repartition(n, "key", "tile").sortWithinPartitions("key", "tile")
    links = dealt.mapInPandas(_link_batches(max_bits), "a long, b long")
    linked = distinct.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left")
    linked = linked.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    groups = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = linked.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(member, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
