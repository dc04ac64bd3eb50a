"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def rows(values, places=6):
    return sorted((tuple(norm(v, places) for v in r) for r in values), key=repr)


def assert_same(df, con, sql, places=6):
    got = rows(df.collect(), places)
    want = rows(con.execute(sql).fetchall(), places)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:3]
