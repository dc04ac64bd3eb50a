"""Finding secrets in text: fixed patterns, and Markov models of characters for strings that no pattern names.

Two first-order models, of random strings and of ordinary identifiers, are counted from labelled
samples. A candidate is a long run of letters and digits; its score is the log of how much likelier the
random model makes it. The table of log ratios becomes a constant array, so training and scanning are
DataFrame functions throughout.

Spans count characters (code points), end exclusive. Null text has no spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
# Runs are taken whole, so a look-behind replaces trying again at every character.
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WIDTH = len(ALPHABET) + 1
SAMPLE_DOCUMENTS = 20_000
MATCHES_PER_BLOCK = 256
SPAN = "struct<start:int,kind:int,end:int,found:string>"
SHORTEST = 20  # characters of the shortest candidate
MIN_SCORE = 20.0  # natural log, where no held-out strings set it: ordinary strings outnumber secrets by far
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _codes(string: Column) -> Column:
    """Each character's position in the alphabet (0: any other)."""
    return F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _neighbours(codes: Column, combine) -> Column:
    """``combine`` of every two neighbouring codes."""
    pairs = F.greatest(F.size(codes) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, F.lit(1), pairs), F.slice(codes, F.lit(2), pairs), combine)


def _character_pairs(strings: DataFrame) -> DataFrame:
    """Counts of neighbouring characters, as positions in the alphabet."""
    coded = strings.where(F.length("string") > 1).select("random", _codes(F.col("string")).alias("codes"))
    pairs = _neighbours(F.col("codes"), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return coded.select("random", F.inline(pairs)).groupBy("random", "a", "b").count()


def train(strings: DataFrame) -> list[float]:
    """Log ratios of the two models, for every pair of characters, from labelled strings.

    ``strings``: string, random (true for random strings, false for identifiers). Each model mixes its pair counts
    with how often the second character occurs at all, and that with a uniform share, so rare pairs have sound odds.
    """
    counts = {(r.random, r.a, r.b): r["count"] for r in _character_pairs(strings).collect()}
    codes, logs = range(WIDTH), {}
    for kind in (True, False):
        single = [sum(counts.get((kind, a, b), 0) for a in codes) + 0.5 for b in codes]
        for a in codes:
            total = sum(counts.get((kind, a, b), 0) for b in codes)
            for b in codes:
                share = single[b] / sum(single)
                logs[kind, a, b] = math.log((counts.get((kind, a, b), 0) + WIDTH / 2 * share) / (total + WIDTH / 2))
    return [logs[True, a, b] - logs[False, a, b] for a in codes for b in codes]


def spellings(digest: Column) -> Column:
    """A hex digest in the usual spellings of random keys: hex in either case, base 64, letters and digits, base 32, base 36."""
    base64 = F.base64(F.unhex(digest))
    parts = [F.substring(digest, at, 15) for at in (1, 16, 31)]  # 60 bits each: 12 digits to base 32
    base32 = F.translate(F.concat(*[F.lpad(F.conv(p, 16, 32), 12, "0") for p in parts]), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)
    base36 = F.lower(F.concat(*[F.conv(p, 16, 36) for p in parts]))
    return F.array(digest, F.upper(digest), base64, F.regexp_replace(base64, "[+/=]", ""), base32, base36)


def labelled_strings(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Training strings from about ``sample_documents`` documents, chosen by a hash of doc_id.

    Random: values that the fixed patterns find, and digests of the doc_ids written as keys and tokens usually are.
    Identifiers: words of eight or more characters outside such finds.
    """
    share = min(1.0, sample_documents / max(1, documents.count()))
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string"), F.lit("secrets")), 11) / float(2 ** 53)
    chosen = documents.where(place < share).select(
        F.coalesce("text", F.lit("")).alias("text"), F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256).alias("digest"))
    found = chosen.select("digest", F.regexp_extract_all("text", F.lit(HEX), F.lit(0)).alias("hex"), F.regexp_extract_all(
        F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), HEX, " "), F.lit(IDENTIFIER), F.lit(0)).alias("words"))
    return (found.select(F.explode(F.concat("hex", spellings(F.col("digest")))).alias("string"), F.lit(True).alias("random"))
            .unionByName(found.select(F.explode("words").alias("string"), F.lit(False).alias("random"))))


def _table(ratios: list[float]) -> Column:
    return F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")


def randomness(string: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a string under the two models; ``ratios`` is the trained table as an array column."""
    steps = F.transform(F.array(_codes(string)), lambda codes: _neighbours(codes, lambda a, b: F.get(ratios, a * WIDTH + b)))
    return F.aggregate(F.flatten(steps), F.lit(0.0), lambda total, step: total + step)


def cut_off(strings: DataFrame, ratios: list[float]) -> float:
    """The score from which a string counts as random, set by labelled strings that the models have not seen.

    99 in 100 random strings of the shortest length reach it, unless more than 1 in 1,000 ordinary words would too; then
    it is as high as those need.
    """
    score = randomness(F.substring("string", 1, SHORTEST), _table(ratios))
    at = strings.select("random", score.alias("score")).agg(
        F.expr("percentile_approx(score, 0.01) filter (where random)").alias("random"),
        F.expr("percentile_approx(score, 0.999) filter (where not random)").alias("ordinary")).first()
    return MIN_SCORE if at.random is None else max(at.random, at.random if at.ordinary is None else at.ordinary)


def fit(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> tuple[list[float], float]:
    """The log ratios and the cut-off for ``find_secrets``: four fifths of the sampled strings train, the others set the cut-off."""
    strings = labelled_strings(documents, sample_documents).withColumn("part", F.pmod(F.xxhash64("string"), F.lit(5))).persist()
    try:
        ratios = train(strings.where("part > 0"))
        return ratios, cut_off(strings.where("part = 0"), ratios)
    finally:
        strings.unpersist()


def _running(start, items: Column, step, finish_type: str) -> Column:
    """What ``step(position, item)`` makes of each item, with the position after the items before it.

    ``step`` returns the new position and the made value. Appending copies the values so far, so callers keep ``items`` short.
    """
    state = F.struct(start.alias("at"), F.array().cast(f"array<{finish_type}>").alias("made"))

    def add(state: Column, item: Column) -> Column:
        at, made = step(state["at"], item)
        return F.struct(at.alias("at"), F.concat(state["made"], F.array(made)).alias("made"))

    return F.aggregate(items, state, add)["made"]


def _located(text: Column, pattern: str, found: Column, kind: int) -> Column:
    """Spans of all matches: the texts between them, from splitting, tell where each begins.

    Matches are placed in blocks, each from its own first position, so that many matches do not take their number squared.
    """
    def span_step(at: Column, pair: Column):
        begin = at + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        return end, F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["found"].alias("found"))

    def block_step(at: Column, block: Column):
        size = F.aggregate(block, F.lit(0), lambda n, p: n + F.length(p["between"]) + F.length(p["found"]))
        return at + size, F.struct(at.alias("first"), block.alias("pairs"))

    between = F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda b, f: F.struct(b.alias("between"), f.alias("found")))
    last = F.floor((F.size(found) - 1) / MATCHES_PER_BLOCK).cast("int")
    blocks = F.flatten(F.transform(F.array(pairs), lambda all_pairs: F.transform(
        F.sequence(F.lit(0), last), lambda k: F.slice(all_pairs, k * MATCHES_PER_BLOCK + 1, F.lit(MATCHES_PER_BLOCK)))))
    placed = _running(F.lit(0), blocks, block_step, "struct<first:int,pairs:array<struct<between:string,found:string>>>")
    spans = F.flatten(F.transform(placed, lambda b: _running(b["first"], b["pairs"], span_step, SPAN)))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(documents: DataFrame, ratios: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``secrets``: spans (start, kind, end, found) in order of start, then kind as listed in ``KINDS``.

    ``documents`` needs a text column; a column named secrets is replaced. Random strings are reported where
    they touch no span of the fixed patterns.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c.lower() != "secrets"]).alias("row")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    patterns = (ASSIGN, ACCESS, HEX, CANDIDATE)
    found = documents.select(kept).select("row", *[
        F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"found{k}") for k, p in enumerate(patterns)])
    located = found.select("row", *[_located(text, p, F.col(f"found{k}"), k).alias(f"spans{k}") for k, p in enumerate(patterns)])
    table = _table(ratios)
    fixed = F.concat(F.filter("spans0", lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6),
                     F.filter("spans1", lambda s: F.length(s["found"]) >= 20), F.col("spans2"))
    with_fixed = located.select("row", "spans3", F.array_sort(fixed).alias("fixed"))

    def is_random(s: Column) -> Column:
        mixed = s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]")
        likely = F.when(mixed, randomness(s["found"], table) >= min_score).otherwise(False)
        free = ~F.exists("fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
        return F.when(likely, free).otherwise(False)

    return with_fixed.select("row.*", F.array_sort(F.concat("fixed", F.filter("spans3", is_random))).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            apart, F.concat(state["parts"], F.array(before, F.lit(mask)))).otherwise(state["parts"]).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
