"""Hand-worked cases for the row-level functions and small operators."""

import math

from pyspark.sql import functions as F

from patrolstream.functions import dictionaries
from patrolstream.functions.vectors import add_hashed_vector, assemble, unpack
from patrolstream.operators import features as feat_ops
from patrolstream.sources import frames as fr
from patrolstream.sources import metric_logs


def test_a_column_name_chooses_its_slot(spark):
    names = ["district_code", "x_scaled", "y_scaled", "hour", "minute", "year"]
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0, 6.0)], names)
    row = add_hashed_vector(df, names).first()
    slots = dict(zip(row["values"], row["indices"]))
    assert [slots[v] for v in (1.0, 2.0, 3.0, 4.0, 5.0, 6.0)] == [255183, 179496, 238089, 98431, 111229, 221315]


def test_category_lookup_is_exact(spark):
    cats = spark.createDataFrame([(1, "FRAUD"), (39, "BURGLARY")], "category_code int, category string")
    df = spark.createDataFrame([("FRAUD",), ("BURGLARY",), ("fraud",), ("FRAUD ",), (None,)], "category string")
    got = [r["label"] for r in dictionaries.encode_category(df, cats).collect()]
    assert got == [1, 39, None, None, None]


def test_category_lookup_join_path_above_literal_limit(spark):
    cats = spark.createDataFrame([(1, "FRAUD"), (39, "BURGLARY")], "category_code int, category string")
    df = spark.createDataFrame([("FRAUD",), ("x",), (None,)], "category string")
    got = dictionaries.lookup(df, "category", cats, "category", "category_code", "label", literal_limit=1)
    assert sorted(got.collect(), key=lambda r: str(r["category"])) == sorted(
        [("FRAUD", 1), ("x", None), (None, None)], key=lambda r: str(r[0]))


def test_weekday_codes(spark):
    df = spark.createDataFrame([("Monday",), ("sunday",), ("Sunday",), (" Friday",)], "d string")
    got = [r[0] for r in df.select(dictionaries.weekday_name_code(F.col("d"))).collect()]
    assert got == [1, None, 7, None]


def test_minmax_scaling_cases(spark):
    # Values 1, 3, NaN in one batch and 5, 5, 5 in another; null stays null.
    rows = [(1, 0, 1.0), (2, 0, 3.0), (3, 0, float("nan")), (4, 1, 5.0), (5, 1, 5.0), (6, 1, 5.0), (7, 0, None)]
    df = spark.createDataFrame(rows, "row_id long, batch_id long, x double").withColumn("y", F.col("x"))
    bounds = feat_ops.coordinate_bounds(df)
    got = {r["row_id"]: r["x_scaled"] for r in feat_ops.scale_by_batch(df, bounds).collect()}
    assert got[1] == 0.0 and got[2] == 1.0 and math.isnan(got[3]) and got[7] is None
    assert got[4] == got[5] == got[6] == 0.5


def test_assemble_and_unpack(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (float("nan"), 1.0)], "x double, y double")
    arr = df.select(assemble("x", "y").alias("v"))
    rows = arr.collect()
    assert rows[0]["v"] == [1.0, 2.0] and rows[1]["v"] is None and math.isnan(rows[2]["v"][0])
    back = arr.select(*unpack(F.col("v"), ["a", "b"])).collect()
    assert back[0]["a"] == 1.0 and back[1]["a"] is None


def test_hashed_vector_skips_nulls_keeps_zero(spark):
    df = spark.createDataFrame([(0.0, None)], "hour double, year double")
    row = add_hashed_vector(df, ["hour", "year"]).first()
    assert row["size"] == 262144 and row["indices"] == [98431] and row["values"] == [0.0]


def test_split_keys_sort_as_text(spark):
    # Keys f2, f10, f0 bind in the order f0, f10, f2.
    df = spark.createDataFrame([({"f2": "c", "f10": "b", "f0": "a"},)], "fields map<string,string>")
    got = df.select(F.transform(F.array_sort(F.map_keys("fields")), lambda k: F.col("fields")[k])).first()[0]
    assert got == ["a", "b", "c"]


def test_envelope_decoding_rules(spark):
    # Made-up frames covering an empty envelope, a truncated line, padding and a bad key.
    payloads = [
        (1, 0, '{}'), (2, 0, '{"1":{"f0":"x"'), (3, 0, '   '),
        (4, 0, ' {"7":{"f0":"2015-03-08 02:30:15","f1":"A","f2":"B","f3":"C","f4":"D","f5":"E","f6":"F",'
               '"f7":-122.4200,"f8":" 37.76 "}} '),
        (5, 0, '{"x9":{"f0":"a","f1":"b","f2":"c","f3":"d","f4":"e","f5":"f","f6":"g","f7":"1","f8":"2"},'
               '"8":{"f0":"a"}}'),
    ]
    frames = spark.createDataFrame(payloads, "frame_id long, batch_id long, payload string").withColumn(
        "received_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    parsed = fr.with_envelopes(frames)
    records = fr.decode_records(parsed)
    keys = sorted((r["frame_id"], r["record_key"], r["position"]) for r in records.collect())
    assert keys == [(4, "7", 0), (5, "8", 1), (5, "x9", 0)]
    fields = {r["record_key"]: r["fields"] for r in records.collect()}
    assert fields["7"]["f7"] == "-122.4200" and fields["7"]["f8"] == " 37.76 "
    rows = fr.incident_rows(records).collect()
    assert len(rows) == 1 and rows[0]["row_id"] == 7 and rows[0]["y"] == 37.76
    assert str(rows[0]["occurred_at"]) == "2015-03-08 02:30:15"
    reasons = sorted((r["frame_id"], r["reason"]) for r in fr.rejects(parsed, records).collect())
    assert reasons == [(2, "invalid_json"), (5, "bad_key"), (5, "wrong_fields")]


def test_split_frames_literal_delimiter(spark):
    # Made-up payloads: pieces separated by a three-character delimiter, one empty line.
    df = spark.createDataFrame([(1, 0, "a}\\}b}\\}}\\} "), (2, 0, "")], "frame_id long, batch_id long, payload string")
    got = [(r["frame_id"], r["piece_no"], r["piece"]) for r in fr.split_pieces(df, "}\\}").collect()]
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 3, " ")]


def test_log_lines_skip_header_and_trailing_break(spark):
    # A made-up log file: header value, a CR-LF line, a 'nan' line, an empty line, a final break.
    logs = spark.createDataFrame([("logs/r1/MLP.txt", "0.1\n0.2\r\n nan \n\n0.3\n")], "path string, content string")
    got = [(r["run"], r["model"], r["line_no"], r["accuracy"]) for r in metric_logs.log_lines(logs).collect()]
    assert got == [("r1", "MLP", 1, 0.2), ("r1", "MLP", 2, None), ("r1", "MLP", 3, None), ("r1", "MLP", 4, 0.3)]
