"""Feature preparation for the incident learners.

One feature row per distinct record: label and district codes by exact dictionary lookup,
coordinates rescaled to [0, 1] by the bounds of the record's own batch, and date parts of
the occurrence time.

Plan shape: one partial-aggregated pass computes per-batch coordinate bounds from the raw
rows (repeated deliveries are identical, so they do not change a minimum or maximum); the
bounds table has one row per batch and is broadcast. Records are deduplicated on ``row_id``
with a map-side partial aggregate, then every other step is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstream.functions import dictionaries
from patrolstream.functions.dates import date_part_columns
from patrolstream.functions.dictionaries import literal_map
from patrolstream.functions.vectors import add_hashed_vector
from patrolstream.operators.small import join_small

FEATURE_COLUMNS = ["row_id", "batch_id", "district_code", "x_scaled", "y_scaled", "hour", "minute", "year", "label"]
# What the features are made from.
RECORD_COLUMNS = ["row_id", "batch_id", "occurred_at", "category", "district", "x", "y"]
HASHED_COLUMNS = ["district_code", "x_scaled", "y_scaled", "hour", "minute", "year"]

# Inputs of each model, in order.
MODEL_FEATURES = {
    "mlp": ["district_code", "x_scaled", "y_scaled"],
    "svm": ["district_code", "x_scaled", "y_scaled", "hour"],
    "nb": ["district_code", "x_scaled", "y_scaled", "hour"],
    "kmeans": ["district_code", "x_scaled", "y_scaled", "hour"],
}


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per record; repeated deliveries of a record are identical rows, so any copy serves.

    Select the needed columns first: deduplicating whole projected rows is a hash aggregate
    with map-side combining, cheaper than keeping the first value of every other column.
    """
    return df.distinct()


def finite_or_null(c: Column) -> Column:
    """The value unless it is NaN (NaN becomes null), for NaN-ignoring aggregates."""
    return F.when(~F.isnan(c), c)


def coordinate_bounds(df: DataFrame, group_cols=("batch_id",), cols=("x", "y"), also=()) -> DataFrame:
    """Least and greatest value of each coordinate per group, ignoring null and NaN; ``also`` adds other aggregates."""
    aggs = [*also]
    for c in cols:
        v = finite_or_null(F.col(c))
        aggs += [F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max")]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def minmax_scaled(c: Column, lo: Column, hi: Column) -> Column:
    """(c - lo) / (hi - lo); 0.5 when hi = lo; null stays null and NaN stays NaN."""
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(c), F.lit(float("nan")))
            .when(hi == lo, F.lit(0.5))
            .otherwise((c - lo) / (hi - lo)))


def scale_by_batch(records: DataFrame, bounds, cols=("x", "y"), group_cols=("batch_id",)) -> DataFrame:
    """Add ``<c>_scaled`` for each coordinate using the bounds of the record's group.

    ``bounds`` is a table (group columns, ``<c>_min``, ``<c>_max``) or, for jobs that already hold
    the bounds of a few batches, a ``Mapping`` of batch_id to a row with those fields; the mapping
    becomes a literal in the projection, with no join.
    """
    if isinstance(bounds, Mapping):
        fields = [f"{c}_{s}" for c in cols for s in ("min", "max")]
        entries = literal_map((int(b), F.struct(*[F.lit(row[f]).cast("double").alias(f) for f in fields]))
                              for b, row in bounds.items())
        looked = F.try_element_at(entries, F.col(group_cols[0]))
        joined = records.select("*", *[looked[f].alias(f) for f in fields])
    else:
        joined = join_small(records, bounds, list(group_cols), "left")
    joined = joined.withColumns({f"{c}_scaled": minmax_scaled(F.col(c), F.col(f"{c}_min"), F.col(f"{c}_max")) for c in cols})
    return joined.drop(*[f"{c}_{s}" for c in cols for s in ("min", "max")])


def scale_by_fixed_bounds(records: DataFrame, bounds: DataFrame, cols=("x", "y")) -> DataFrame:
    """Add ``<c>_scaled`` using one set of bounds (a one-row table) for every record."""
    row = bounds.first()
    out = records
    for c in cols:
        lo, hi = row[f"{c}_min"], row[f"{c}_max"]
        lo_c = F.lit(lo).cast("double")
        hi_c = F.lit(hi).cast("double")
        out = out.withColumn(f"{c}_scaled", minmax_scaled(F.col(c), lo_c, hi_c))
    return out


def encode_names(df: DataFrame, categories, districts) -> DataFrame:
    out = df
    if categories is not None:
        out = dictionaries.encode_category(out, categories)
    return dictionaries.encode_district(out, districts)


def build_features(incidents: DataFrame, categories, districts, with_hash: bool = False, bounds=None,
                   parts=("hour", "minute", "year"), with_weekday: bool = False) -> DataFrame:
    """The per-batch feature table the learners read: one row per distinct ``row_id``.

    ``bounds`` (a table of batch_id, x_min, x_max, y_min, y_max, or a mapping of batch_id to such
    a row) may be passed when already computed; the dictionaries may be collected mappings.
    Repeated deliveries are identical rows, so their feature rows are identical too: encoding,
    scaling and date parts run first (narrow, per row) and only the numeric feature rows are
    deduplicated, which keeps the one shuffle free of text columns.
    """
    raw = incidents.select(*RECORD_COLUMNS)
    if bounds is None:
        bounds = coordinate_bounds(raw.select("batch_id", "x", "y"))
    feats = encode_names(scale_by_batch(raw, bounds), categories, districts)
    extra = [dictionaries.weekday_code(F.col("occurred_at")).alias("weekday")] if with_weekday else []
    feats = feats.select("row_id", "batch_id", "district_code", "x_scaled", "y_scaled",
                         *date_part_columns(F.col("occurred_at"), parts), *extra, "label")
    feats = dedupe_records(feats)
    if with_hash:
        feats = add_hashed_vector(feats, HASHED_COLUMNS).select(*FEATURE_COLUMNS, "indices", "values")
    return feats


def features_for_unlabeled(unlabeled: DataFrame, districts: DataFrame, bounds: DataFrame | None = None
                           ) -> DataFrame:
    """Features of records without a category: scaled by ``bounds`` or by the table's own range."""
    raw = unlabeled.select("row_id", "occurred_at", "district", "x", "y")
    if bounds is None:
        bounds = coordinate_bounds(raw.select("x", "y"), group_cols=())
    scaled = scale_by_fixed_bounds(raw, bounds)
    feats = dictionaries.encode_district(scaled, districts)
    return feats.select("row_id", "district_code", "x_scaled", "y_scaled",
                        *date_part_columns(F.col("occurred_at"), ("hour", "minute", "year")))


def usable_by(model: str, require_label: bool = True) -> Column:
    """True where all features of ``model`` are non-null and not NaN (and the label is known, for classifiers)."""
    ok = F.col("label").isNotNull() if require_label else F.lit(True)
    for c in MODEL_FEATURES[model]:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return ok


def project_features(feats: DataFrame) -> DataFrame:
    """Each model's feature array per usable record: one row per record and model, made in one pass."""
    inputs = F.array(*[
        F.when(usable_by(m, require_label=(m != "kmeans")), F.struct(
            F.lit(m).alias("model"), F.array(*[F.col(c).cast("double") for c in cols]).alias("features")))
        for m, cols in MODEL_FEATURES.items()])
    rows = feats.select("row_id", "batch_id", F.explode(F.array_compact(inputs)).alias("input"), "label")
    return rows.select("row_id", "batch_id", "input.model", "input.features", "label")
