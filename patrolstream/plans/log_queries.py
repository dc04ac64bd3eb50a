"""Jobs over the text accuracy logs written by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.operators import log_analysis
from patrolstream.sources import metric_logs, tables


def _lines(spark: SparkSession, data_dir: str, keep_files: bool = False) -> DataFrame:
    return metric_logs.log_lines(tables.accuracy_logs(spark, data_dir).select("path", "content"), keep_files=keep_files)


def scan_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy values of every kept log line, first line of each file skipped."""
    return _lines(spark, data_dir)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_analysis.learning_curves(_lines(spark, data_dir))


def accuracy_summary_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_analysis.run_summary(_lines(spark, data_dir, keep_files=True))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_analysis.best_model_per_batch(_lines(spark, data_dir))


def tuning_curves(spark: SparkSession, data_dir: str, model_file: str = "MLP.txt") -> DataFrame:
    """Accuracy of every MLP tuning run aligned by batch; shorter runs are padded with nulls."""
    logs = tables.accuracy_logs(spark, data_dir).select("path", "content")
    logs = logs.where(F.col("path").endswith("/" + model_file))
    lines = metric_logs.log_lines(logs, keep_files=True)
    longest = lines.agg(F.max("line_no")).first()[0] or 0
    return log_analysis.aligned_runs(lines, longest)
