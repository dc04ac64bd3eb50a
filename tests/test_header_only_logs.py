from patrolstream.operators import log_analysis
from patrolstream.sources.metric_logs import log_lines


def test_files_without_values_stay_in_the_summaries(spark):
    logs = spark.createDataFrame([("logs/a/MLP.txt", "accuracy\n"), ("logs/b/MLP.txt", "accuracy\n0.5\r\n\n0.25\n"),
                                  ("logs/c/MLP.txt", ""), ("logs/d/MLP.txt", None)], "path string, content string")
    assert [(r.run, r.line_no, r.accuracy) for r in log_lines(logs).orderBy("line_no").collect()] == [
        ("b", 1, 0.5), ("b", 2, None), ("b", 3, 0.25)]
    lines = log_lines(logs, keep_files=True)
    summary = {r.run: (r.n_lines, r.n_values, r.best_accuracy) for r in log_analysis.run_summary(lines).collect()}
    assert summary == {"a": (0, 0, None), "b": (3, 2, 0.5), "c": (0, 0, None), "d": (0, 0, None)}
    assert log_analysis.aligned_runs(lines, 3).count() == 12
    assert log_analysis.aligned_runs(lines, 0).count() == 0
