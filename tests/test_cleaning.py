"""Repairs of names and places, on records made up for these tests."""

from patrolstream.operators import cleaning

NAN = float("nan")
ROWS = [  # row_id, batch_id, category, district, address, x, y, then what is expected of the last six
    (1, 0, "theft", "north", "a", -122.4, 37.7, "THEFT", "north", -122.4, 37.7, ["category"]),
    (1, 0, "theft", "north", "a", -122.4, 37.7, "THEFT", "north", -122.4, 37.7, ["category"]),
    (2, 0, " Theft  ", " NORTH", "a", 0.0, 90.0, "THEFT", "North", -122.5, 37.6, ["category", "district", "x", "y"]),
    (3, 0, "thefts", "x", "a", -122.5, 37.6, "thefts", "x", -122.5, 37.6, []),
    (4, 1, None, None, "a", -122.5, NAN, None, None, -122.5, 37.6, ["y"]),
    (5, 1, "\ttheft", "North", None, -120.5, 37.5, "\ttheft", "North", None, None, ["x", "y"]),
    (6, 1, "É", "North", "b", None, 37.5, "É", "North", None, None, ["y"]),
    (7, 1, "THEFT", "north", "a ", -123.0, 38.0, "THEFT", "north", -123.0, 38.0, []),
]
COLUMNS = "row_id long, batch_id long, category string, district string, address string, x double, y double"


def test_names_and_places(spark):
    incidents = spark.createDataFrame([r[:7] for r in ROWS], COLUMNS)
    categories = spark.createDataFrame([("THEFT", 1), ("é", 2)], "category string, category_code int")
    # Both spellings are names, so each keeps itself; others take the smaller one.
    districts = spark.createDataFrame([("north", 1), ("North", 2)], "district string, district_code int")
    cleaned = cleaning.clean_records(incidents, categories, districts).cache()
    found = {r.row_id: (r.category, r.district, r.x, r.y, r.repairs) for r in cleaned.collect()}
    assert found == {r[0]: r[7:] for r in ROWS} and cleaned.count() == 7
    again = cleaning.clean_records(cleaned.drop("repairs"), categories, districts)
    assert again.where("size(repairs) > 0").count() == 0 and again.count() == 7
    report = {(r.batch_id, r.column): (r.n_repaired, r.n_emptied) for r in cleaning.repair_report(cleaned).collect()}
    assert report == {(0, "category"): (2, 0), (0, "district"): (1, 0), (0, "x"): (1, 0), (0, "y"): (1, 0), (1, "x"): (1, 1), (1, "y"): (3, 2)}


def test_empty_tables(spark):
    incidents = spark.createDataFrame([r[:7] for r in ROWS], COLUMNS)
    categories = spark.createDataFrame([], "category string, category_code int")
    districts = spark.createDataFrame([], "district string, district_code int")
    assert cleaning.clean_records(incidents.limit(0), categories, districts).count() == 0
    kept = cleaning.clean_records(incidents, categories, districts)
    assert {(r.row_id, r.category, r.district) for r in kept.collect()} == {(r[0], r[2], r[3]) for r in ROWS}
