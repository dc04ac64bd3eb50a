"""Reading text accuracy logs: one accuracy per line, first line of each file skipped.

Each file arrives whole as one row (``path``, ``content``). Lines are split with JVM string
functions and exploded with their position, so a file is never read line by line in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PATH_PATTERN = r"^(?:.*/)?logs/(.+)/([^/]+)$"


def parse_decimal(text: Column) -> Column:
    """``text`` trimmed of spaces as a finite double, else null ('nan', '1e999', empty text and words give null)."""
    t = F.trim(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def run_of(path: Column) -> Column:
    return F.regexp_extract(path, PATH_PATTERN, 1)


def model_of(path: Column) -> Column:
    return F.regexp_replace(F.regexp_extract(path, PATH_PATTERN, 2), r"\.txt$", "")


def log_lines(logs: DataFrame, skip_first: bool = True, keep_files: bool = False) -> DataFrame:
    """(path, run, model, line_no, accuracy): one row per kept line of every file.

    Lines split at '\\n' with one trailing '\\r' dropped; the empty piece after a final line break
    is dropped; other empty lines are kept and give a null accuracy. With ``keep_files`` a file
    without any kept line still has one row, whose line_no is null.
    """
    pieces = F.split(F.col("content"), "\n", -1)
    first = 1 if skip_first else 0
    n_kept = F.size(pieces) - first - F.when(F.element_at(pieces, -1) == "", 1).otherwise(0)
    explode = F.posexplode_outer if keep_files else F.posexplode
    lines = logs.select("path", explode(F.slice(pieces, first + 1, F.greatest(n_kept, F.lit(0)))).alias("pos", "line"))
    return lines.select(
        "path", run_of(F.col("path")).alias("run"), model_of(F.col("path")).alias("model"),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        parse_decimal(F.regexp_replace("line", "\r$", "")).alias("accuracy"))
