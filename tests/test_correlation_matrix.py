"""Correlation of all pairs of variables, each over the rows that have both."""

import math
import re

import numpy as np
import pytest

from patrolstream.operators.correlation import pearson_matrix

NAMES = ["p", "q", "same", "bare"]
# Made up for the test: every pattern of missing values, a variable that never changes, and one without any value.
ROWS = [(2000.1 + i % 7, None if i % 3 == 0 else math.nan if i % 5 == 0 else (i * i) % 11 / 3, None if i % 4 == 0 else 0.1, None)
        for i in range(60)]
SCHEMA = "p double, q double, same double, bare double"


def by_hand(rows, i, j):
    both = np.array([(r[i], r[j]) for r in rows if not any(r[k] is None or math.isnan(r[k]) for k in (i, j))]).reshape(-1, 2)
    varies = len(both) and both[:, 0].min() < both[:, 0].max() and both[:, 1].min() < both[:, 1].max()
    return len(both), np.corrcoef(both.T)[0, 1] if varies else None


@pytest.mark.parametrize("rows", [ROWS, ROWS + ROWS[:20], ROWS[:1], []], ids=["mixed", "repeated", "one row", "no rows"])
def test_matrix_by_hand(spark, rows):
    found = {(r.a, r.b): (r.n, r.pearson) for r in pearson_matrix(spark.createDataFrame(rows, SCHEMA).repartition(5), NAMES).collect()}
    assert len(found) == len(NAMES) ** 2
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES):
            n, r = by_hand(rows, i, j)
            assert found[a, b] == found[b, a] and found[a, b][0] == n
            assert found[a, b][1] == (None if r is None else 1.0 if a == b else pytest.approx(r, abs=1e-12))


def test_each_variable_is_summed_up_once_for_all_partners(spark):
    plan = pearson_matrix(spark.createDataFrame(ROWS, SCHEMA), NAMES[:3])._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"partial_(?:var|stddev)_pop\(", plan)) == 3
