"""Helpers that control where and how often expensive per-row expressions are evaluated."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def evaluate_once(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown so that downstream filters reuse computed columns.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a parsed
    value would be parsed once per reference. It doesn't push filters below a generator, and this
    one emits each row once, unchanged, within the same task. Select only the needed columns first.
    """
    return rows.selectExpr("inline(array(struct(*)))")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed.

    Unlike a plain cache, this lets AQE coalesce partitions to suit the data size, so writing a
    small cached DataFrame doesn't produce one file per shuffle partition.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_COALESCE_CACHED)
    conf.set(_COALESCE_CACHED, "true")
    rows.persist()
    conf.set(_COALESCE_CACHED, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def observed(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are available after the write, without a second pass.

    Call this after the last shuffle, where Spark counts each task once regardless of retries.
    """
    observation = Observation()
    metric_exprs = (
        F.coalesce(metric, F.lit(0)).alias(name) for name, metric in metrics.items()
    )
    return rows.observe(observation, *metric_exprs), observation
