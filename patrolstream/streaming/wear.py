"""Testing finished classifiers on each later batch before they learn it.

Two editions of every model predict all complete records of a batch: one as it was when its training was finished, and one
that has learnt every batch since. Their difference shows whether models wear out, and whether further training pays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstream.sources.store import PartitionedLog
from patrolstream.streaming.models import predict_all

COUNTS_SCHEMA = "model string, batch_id bigint, n bigint, n_updated bigint, n_frozen bigint, n_baseline bigint"


def usual_label(label_counts: dict[int, int]) -> int | None:
    """The most frequent label, of equal ones the lowest; None when nothing was learnt."""
    label = min(label_counts, key=lambda c: (-label_counts[c], c), default=None)
    return label if label is not None and label_counts[label] else None


class WearTest:
    """Writes both editions' predictions of a batch to a log; a batch that is tried again replaces its own."""

    def __init__(self, log: PartitionedLog, run_id: str, finished: dict):
        """``finished``: the models by name, as they were when training was finished."""
        self.log, self.run_id, self.finished = log, run_id, finished

    def __call__(self, feats: DataFrame, batch_id: int, states: dict) -> None:
        editions = {f"{edition} {name}": model for edition, models in (("updated", states), ("frozen", self.finished))
                    for name, model in models.items()}
        edition_and_model = F.split("name", " ", 2)
        self.log.write(predict_all(editions, feats.where("complete")).select(
            F.lit(self.run_id).alias("run_id"), edition_and_model[1].alias("model"), F.lit(batch_id).cast("long").alias("batch_id"),
            edition_and_model[0].alias("edition"), "row_id", "label", "prediction"))

    def counts(self, baseline_label: int | None) -> DataFrame:
        """Right predictions of each model and batch, beside those of always predicting ``baseline_label``."""
        if not self.log.exists():
            return self.log.spark.createDataFrame([], COUNTS_SCHEMA)
        updated, right = F.col("edition") == "updated", F.col("prediction") == F.col("label")
        return self.log.read(self.run_id).groupBy("model", "batch_id").agg(
            F.count_if(updated).alias("n"), F.count_if(updated & right).alias("n_updated"),
            F.count_if(~updated & right).alias("n_frozen"),
            F.count_if(updated & (F.col("label") == F.lit(baseline_label).cast("int"))).alias("n_baseline"))
