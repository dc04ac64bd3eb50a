from patrolstream.sources.store import PartitionedLog


def test_partition_columns_keep_their_types(spark, tmp_path):
    log = PartitionedLog(spark, str(tmp_path / "log"))
    rows = [("007", "NB", 3, 0.5), ("2024-01-01", "NB", 4, 0.25)]
    log.write(spark.createDataFrame(rows, "run_id string, model string, batch_id long, accuracy double"))
    out = log.read().select("run_id", "model", "batch_id", "accuracy")
    assert dict(out.dtypes) == {"run_id": "string", "model": "string", "batch_id": "bigint", "accuracy": "double"}
    assert sorted(map(tuple, out.collect())) == rows
    assert log.read("007").count() == 1
