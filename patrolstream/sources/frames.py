"""Decoding raw incident frames: text lines holding JSON envelopes of records.

A frame's payload is one JSON object ``{"<record key>": {"f0": .., ..., "f8": ..}, ...}``. The
inner fields bind by sorted key order to the nine incident columns. Everything here is JVM
expressions (``from_json``, higher-order functions, regular expressions), so decoding stays
inside whole-stage code generation and scales with the number of frames.

Bare JSON numbers are quoted before parsing so that field values keep their literal text
(``37.7750`` stays ``"37.7750"``); a parser would otherwise re-print them as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = "map<string,map<string,string>>"
INCIDENT_FIELDS = ("occurred_at", "category", "description", "day_of_week", "district", "resolution", "address",
                   "x", "y")
EXPECTED_KEYS = [f"f{i}" for i in range(9)]
JSON_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
# A bare JSON number that is an object member's value: after an unescaped '":', before ',' or '}'.
BARE_NUMBER = r'(?<!\\)(":[ \t\r\n]*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)([ \t\r\n]*[,}])'
RECORD_KEY = r"^-?[0-9]+$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

REASON_INVALID_JSON = "invalid_json"
REASON_WRONG_FIELDS = "wrong_fields"
REASON_BAD_KEY = "bad_key"


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per frame: resent frames are identical rows."""
    return frames.select("frame_id", "batch_id", "received_at", "payload").distinct()


def literal_delimiter_pattern(delimiter: str) -> str:
    """A Java regular expression matching ``delimiter`` as plain text."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in delimiter)


def split_pieces(frames: DataFrame, delimiter: str | None = None) -> DataFrame:
    """(frame_id, batch_id, piece_no, piece): one row per non-empty piece of each payload."""
    if delimiter:
        parts = F.split(F.col("payload"), literal_delimiter_pattern(delimiter), -1)
    else:
        parts = F.array(F.col("payload"))
    exploded = frames.select("frame_id", "batch_id", F.posexplode(parts).alias("piece_no", "piece"))
    return exploded.where(F.col("piece") != "").select(
        "frame_id", "batch_id", F.col("piece_no").cast("int").alias("piece_no"), "piece")


def each_piece(frames: DataFrame, delimiter: str | None) -> DataFrame:
    """``frames`` with one row for every non-empty piece of a payload, cut at a literal delimiter."""
    if not delimiter:
        return frames
    pieces = F.explode(F.split("payload", literal_delimiter_pattern(delimiter), -1)).alias("payload")
    return frames.select(*[c for c in frames.columns if c != "payload"], pieces).where(F.col("payload") != "")


def trimmed(col: Column) -> Column:
    return F.regexp_replace(col, JSON_SPACE, "")


def parse_envelope(text: Column) -> Column:
    """The envelope as map<record key, map<field, text>>; null unless the whole text is one JSON object of objects.

    The parser stops at the end of the first object. So the text is parsed as the first of two array items:
    anything after the object breaks the array, or changes its length.
    """
    quoted = F.regexp_replace(text, BARE_NUMBER, '$1"$2"$3')
    items = F.from_json(F.concat(F.lit("["), quoted, F.lit(", {}]")), f"array<{ENVELOPE_SCHEMA}>")

    def checked(items: Column) -> Column:
        objects = F.forall(F.map_values(items[0]), lambda v: v.isNotNull())
        return F.when((F.size(items) == 2) & objects, items[0])

    return F.when(text.startswith("{") & text.endswith("}"), F.transform(F.array(items), checked)[0])


def with_envelopes(frames: DataFrame) -> DataFrame:
    """Add ``text`` (trimmed payload), ``envelope`` (parsed or null) and ``blank``.

    Exploding an array of one item keeps the optimizer from repeating the parse in every later step.
    """
    texts = frames.select("*", F.explode(F.array(trimmed(F.col("payload")))).alias("text"))
    return texts.select("*", (F.col("text") == "").alias("blank"),
                        F.explode(F.array(parse_envelope(F.col("text")))).alias("envelope"))


def decode_records(parsed: DataFrame) -> DataFrame:
    """One row per record of every valid envelope: (frame_id, batch_id, received_at, record_key, position, fields)."""
    return parsed.where(F.col("envelope").isNotNull()).select(
        "frame_id", "batch_id", "received_at",
        F.posexplode("envelope").alias("position", "record_key", "fields")).select(
        "frame_id", "batch_id", "received_at", "record_key", F.col("position").cast("int").alias("position"),
        "fields")


def good_key(key: Column) -> Column:
    return key.rlike(RECORD_KEY) & key.try_cast("bigint").isNotNull()


def parse_timestamp(text: Column) -> Column:
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def parse_coordinate(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def bind_fields(records: DataFrame) -> DataFrame:
    """Bind each record's fields by sorted key order to the nine typed incident columns."""
    values = F.transform(F.array_sort(F.map_keys("fields")), lambda k: F.col("fields")[k])
    bound = records.withColumn("_v", values)
    cols = []
    for i, name in enumerate(INCIDENT_FIELDS):
        v = F.col("_v")[i]
        if name == "occurred_at":
            v = parse_timestamp(v)
        elif name in ("x", "y"):
            v = parse_coordinate(v)
        cols.append(v.alias(name))
    return bound.select(F.col("record_key").cast("bigint").alias("row_id"), "batch_id",
                        F.col("received_at").cast("timestamp_ntz").alias("received_at"), *cols)


def bindable(records: DataFrame) -> DataFrame:
    """Records with nine fields and a BIGINT key (any nine field names)."""
    return records.where((F.size("fields") == 9) & good_key(F.col("record_key")))


def has_expected_keys(fields: Column) -> Column:
    return F.array_sort(F.map_keys(fields)) == F.array(*[F.lit(k) for k in EXPECTED_KEYS])


def incident_rows(records: DataFrame) -> DataFrame:
    """Typed incident rows of records with a BIGINT key and exactly the fields f0..f8."""
    return bind_fields(records.where(good_key(F.col("record_key")) & has_expected_keys(F.col("fields"))))


def reject_reason(record_key: Column, fields: Column) -> Column:
    """Why a decoded record cannot be ingested; null if it can."""
    return F.when(~good_key(record_key), F.lit(REASON_BAD_KEY)).when(~has_expected_keys(fields), F.lit(REASON_WRONG_FIELDS))


def judged_records(frames: DataFrame) -> DataFrame:
    """Each record, and each line that cannot be parsed, with its ``reason`` to be rejected (null: accepted).

    Adds record_key, fields, reason and raw to the columns of ``frames`` but its payload, which is parsed once.
    Blank lines give no rows.
    """
    def judged(entry: Column) -> Column:
        reason = reject_reason(entry["key"], entry["value"])
        return F.struct(entry["key"].alias("record_key"), entry["value"].alias("fields"), reason.alias("reason"),
                        F.when(reason.isNotNull(), F.to_json(entry["value"])).alias("raw"))

    unreadable = F.struct(F.lit(None).cast("string").alias("record_key"), F.lit(None).cast("map<string,string>").alias("fields"),
                          F.lit(REASON_INVALID_JSON).alias("reason"), F.col("payload").alias("raw"))
    outcomes = F.when(F.col("envelope").isNull(), F.array(unreadable)).otherwise(F.transform(F.map_entries("envelope"), judged))
    return with_envelopes(frames).where(~F.col("blank")).select(
        *[c for c in frames.columns if c != "payload"], F.inline(outcomes))


def accepted(judged: DataFrame) -> DataFrame:
    """The typed incident rows among ``judged_records``."""
    return bind_fields(judged.where(F.col("reason").isNull()))


def rejected(judged: DataFrame) -> DataFrame:
    """The quarantine rows among ``judged_records``."""
    return judged.where(F.col("reason").isNotNull()).select("frame_id", "batch_id", "record_key", "reason", "raw")


def rejects(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """(frame_id, batch_id, record_key, reason, raw) for every line or record that cannot be ingested."""
    bad_lines = parsed.where(~F.col("blank") & F.col("envelope").isNull()).select(
        "frame_id", "batch_id", F.lit(None).cast("string").alias("record_key"),
        F.lit(REASON_INVALID_JSON).alias("reason"), F.col("payload").alias("raw"))
    bad_records = records.withColumn("reason", reject_reason(F.col("record_key"), F.col("fields"))).where(F.col("reason").isNotNull()).select(
        "frame_id", "batch_id", "record_key", "reason", F.to_json("fields").alias("raw"))
    return bad_lines.unionByName(bad_records)


def reject_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected lines and records per batch and reason."""
    return quarantine.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("n"))
