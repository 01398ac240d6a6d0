"""Helpers for collecting Spark stage metrics in scalability tests."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": 4096}


class StageMetrics(NamedTuple):
    tasks: int
    rows_shuffled: int
    bytes_shuffled: int
    memory: int


def collect_stage_metrics(
    spark: SparkSession, job: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``job`` and return the metrics for each of its stages."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    metrics = []
    job()
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        shuffle_write_metrics = stage.shuffleWriteRecords(), stage.shuffleWriteBytes()
        metrics.append(
            StageMetrics(
                stage.numCompleteTasks(),
                *shuffle_write_metrics,
                stage.peakExecutionMemory(),
            )
        )
    return metrics
