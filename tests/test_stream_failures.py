import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from patrolstream.sources.metric_logs import parse_decimal
from patrolstream.streaming import jobs


@pytest.mark.parametrize("trigger", [None, {"processingTime": "1 second"}])
def test_failed_batch_raises(spark, tmp_path, trigger):
    spark.range(5).write.parquet(str(tmp_path / "in"))

    def fail(batch, batch_id):
        raise ValueError("this batch cannot be written")

    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "in")).writeStream.foreachBatch(fail)
    with pytest.raises(StreamingQueryException):
        jobs.run_available(stream, str(tmp_path / "checkpoint"), trigger)


def test_run_limit_does_not_cut_a_replay(spark, tmp_path):
    spark.range(5).repartition(5).write.parquet(str(tmp_path / "in"))
    seen = []
    stream = (spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
              .writeStream.foreachBatch(lambda batch, batch_id: seen.extend(r.id for r in batch.collect())))
    jobs.run_available(stream, str(tmp_path / "checkpoint"), run_limit_s=0)
    assert sorted(seen) == [0, 1, 2, 3, 4]


def test_overflowing_number_is_null(spark):
    df = spark.createDataFrame([("1e999",), ("-1e999",), (" 0.5 ",)], "t string")
    assert [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()] == [None, None, 0.5]
