"""Measure how many rows Spark reads and shuffles within a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


def _iter_latest_stages(spark: SparkSession) -> Iterator:
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        jvm_context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def cost_of_block(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the stages run inside the block; they are populated when the block exits."""
    metrics = JobMetrics()
    baseline_stage_id = next(
        (stage.stageId() for stage in _iter_latest_stages(spark)), -1
    )
    yield metrics
    for stage in _iter_latest_stages(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
