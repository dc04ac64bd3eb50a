import math
from collections import Counter

from patrolstream.operators.association import cramers_v


def brute(pairs):
    pairs = [(v, t) for v, t in pairs if v is not None and t is not None]
    n, cells = len(pairs), Counter(pairs)
    rows, columns = Counter(v for v, _ in pairs), Counter(t for _, t in pairs)
    r, k = len(rows), len(columns)
    if n < 2:
        return n, r, None
    chi = sum((cells[v, t] - rows[v] * columns[t] / n) ** 2 / (rows[v] * columns[t] / n) for v in rows for t in columns)
    room = min(r - (r - 1) ** 2 / (n - 1), k - (k - 1) ** 2 / (n - 1)) - 1
    return n, r, math.sqrt(max(0, chi / n - (r - 1) * (k - 1) / (n - 1)) / room) if room else None


def test_matches_the_table_of_counts(spark):
    rows = [(i % 3, f"v{i % 3 if i % 5 else i % 4}", "one", str(i), None, "x" if i == 4 else None) for i in range(60)]
    rows += [(None, "v1", "one", "a", "b", None), (1, None, None, "c", None, None)]
    df = spark.createDataFrame(rows, "label int, tied string, single string, own string, never string, once string")
    names = df.columns[1:]
    out = {r.feature: r for r in cramers_v(df, names).collect()}
    assert set(out) == set(names)
    for at, name in enumerate(names, 1):
        n, r, v = brute([(row[at], row[0]) for row in rows])
        got = out[name]
        assert (got.n, got.n_values) == (n, r)
        assert got.association is None if v is None else math.isclose(got.association, v, abs_tol=1e-9)
