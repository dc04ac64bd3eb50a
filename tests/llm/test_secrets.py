"""All credentials below are invented for these tests."""

import base64
import hashlib
import random
import re
import string

import pytest

from patrolstream.llm import secrets

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def plain_spans(text):
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text or ""):
            if (len(m[2]) >= 6 if kind == "assign" else len(m[0]) >= (20 if kind == "access" else 24)):
                out.append((m.start(), k, m.end()))
    return sorted(out)


def random_string(rng, n=32):
    return "".join(rng.choices(string.ascii_letters + string.digits, k=n))


@pytest.fixture(scope="module")
def ratios(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices(["con", "fig", "ura", "tion", "get", "user", "name", "list", "item", "2024"], k=6)) for _ in range(400)]
    strings = [(random_string(rng), True) for _ in range(400)] + [(w, False) for w in words]
    return secrets.train(spark.createDataFrame(strings, "string string, random boolean"))


TEXTS = [None, "", "nothing here", 'Token = "abcdef12" and é PASSWORD:short', "secret=token: abcdefgh", "secret=token=abcdefgh",
         "a" * 24 + " " + "b" * 23, "xAKIA" + "Z9" * 10 + "é AKIA12", "api_key='AKIA" + "A1" * 9 + "' " + "0f" * 20,
         "é" * 30 + " apikey: 0123456789abcdef0123456789abcdef", "token = aaaaaaa " * 300, "deadbeef" * 5000]


def test_fixed_patterns_match_python(spark, ratios):
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, secrets int")
    out = secrets.find_secrets(df, ratios).orderBy("doc_id").collect()
    assert [[(s.start, s.kind, s.end) for s in r.secrets if s.kind < 3] for r in out] == [plain_spans(t) for t in TEXTS]


def test_random_strings_are_told_from_identifiers(spark, ratios):
    rng = random.Random(8)
    rows = [(i, f"see {random_string(rng)} there") for i in range(50)]
    rows += [(100 + i, "see " + "".join(rng.choices(["user", "list", "name", "2024", "tion"], k=7)) + " there") for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    hits = {r.doc_id for r in secrets.find_secrets(df, ratios).where("size(secrets) > 0").collect()}
    assert len([i for i in hits if i < 100]) >= 45
    assert not [i for i in hits if i >= 100]


def test_masking(spark, ratios):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    found = secrets.find_secrets(df, ratios)
    for r in found.select("text", "secrets", secrets.masked(found.text, found.secrets).alias("m")).collect():
        want, at = "", 0
        for s in r.secrets:
            if s.start >= at:
                want += r.text[at:s.start] + "[SECRET]"
            at = max(at, s.end)
        assert r.m == (None if r.text is None else want + r.text[at:])


def test_training_strings_and_empty_table(spark):
    df = spark.createDataFrame([(1, "getConfiguration with token = abcdef0123456789abcdef0123456789"), (None, None)], "doc_id long, text string")
    rows = {(r.string, r.random) for r in secrets.labelled_strings(df).collect()}
    assert ("getConfiguration", False) in rows and ("abcdef0123456789abcdef0123456789", True) in rows
    ratios = secrets.train(secrets.labelled_strings(df.limit(0)))
    assert secrets.find_secrets(df.limit(0), ratios).collect() == []


def test_keys_in_usual_spellings_are_found(spark):
    """The cut-off comes from held-out strings; the keys are digests of made-up numbers."""
    rng = random.Random(3)
    parts = ["con", "fig", "ura", "tion", "get", "User", "name", "list", "item", "2024", "_", "-"]
    text = [" ".join("".join(rng.choices(parts, k=rng.randint(3, 9))) for _ in range(30)) for _ in range(300)]
    ratios, cut = secrets.fit(spark.createDataFrame(list(enumerate(text)), "doc_id long, text string"))
    keys = []
    for i in range(40):
        raw = hashlib.sha1(f"key {i}".encode()).digest()
        keys += [("hex", raw.hex().upper()), ("base32", base64.b32encode(raw).decode()), ("base64", base64.b64encode(raw).decode()),
                 ("letters", random_string(rng, 24))]
    rows = [(kind, f"see {key} there") for kind, key in keys] + [("none", t) for t in text]
    found = secrets.find_secrets(spark.createDataFrame(rows, "kind string, text string"), ratios, cut)
    shares = {r.kind: r.share for r in found.groupBy("kind").agg({"secrets": "count"}).join(
        found.where("size(secrets) > 0").groupBy("kind").count(), "kind", "left").selectExpr(
        "kind", "coalesce(count, 0) / `count(secrets)` share").collect()}
    assert shares.pop("none") <= 0.01 and min(shares.values()) >= 0.9, shares


def test_cut_off_without_strings(spark, ratios):
    assert secrets.cut_off(spark.createDataFrame([], "string string, random boolean"), ratios) == secrets.MIN_SCORE
