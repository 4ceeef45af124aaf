"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module
instead builds a histogram of narrow buckets to find the bucket containing each target rank.
Buckets that may still have too many distinct values are split and recounted. The final pass counts
individual values in the remaining buckets only. Every pass aggregates before shuffling, so neither
large groups nor frequent values cause skew. Amounts with cent precision take two passes.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from arpent.operators.combine import full_outer_join_all
from arpent.operators.evaluation import observed
from arpent.sources.workspace import stage

MAX_SORT_VALUES = 50_000
# Initial buckets are 0.1% wide. Fewer than 1.5 million of them cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 1024
_SPLITS_PER_BUCKET = 4096


class Quantile(NamedTuple):
    """A quantile of ``column``: the value below which ``fraction`` of a group's values fall."""

    column: str
    fraction: float


def median(column: str) -> Quantile:
    """Specify the 0.5 quantile: the middle value, or the mean of the two middle values."""
    return Quantile(column, 0.5)


def _assign_buckets(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Drop nulls and assign each value an initial, order-preserving bucket (``_band``)."""
    bucket_sql = f"CAST(signum(`{value_col}`) * log1p(abs(`{value_col}`)) * {_BUCKETS_PER_LOG_UNIT} AS bigint)"
    return rows.where(f"`{value_col}` IS NOT NULL").selectExpr(
        *keys, f"`{value_col}` AS _value", f"{bucket_sql} AS _band"
    )


def _filter_to_buckets(
    values_df: DataFrame, buckets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter to values in the given buckets, adding each bucket's first rank as ``_start``."""
    join_conditions = [f"found.`{key}` <=> wanted.`{key}`" for key in keys]
    join_conditions += ["found._band = wanted._band", "_value BETWEEN _low AND _high"]
    matched_df = values_df.alias("found").join(
        buckets_df.alias("wanted"), F.expr(" AND ".join(join_conditions))
    )
    return matched_df.selectExpr(
        "found.*", "_low", "_high", "_first AS _start", "_total"
    )


def _contains_rank(rank: str) -> str:
    """Build a SQL predicate testing whether ``rank`` is in ``[_first, _first + _rows)``."""
    return f"({rank} >= _first AND {rank} < _first + _rows)"


def _bounding_ranks(fraction: float) -> tuple[str, str]:
    position_sql = f"{fraction} * (_total - 1)"
    return f"floor({position_sql})", f"ceil({position_sql})"


def _find_target_sub_buckets(
    values_df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return the value and rank ranges of each sub-bucket (``_part``) containing a target rank."""
    running_window = Window.partitionBy(*keys, "_start").orderBy("_low")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_exprs = {
        "_first": F.sum("_rows").over(running_window) + F.expr("_start - _rows"),
        "_total": F.coalesce("_total", F.sum("_rows").over(full_window)),
    }
    return (
        values_df.groupBy(*keys, "_band", "_start", "_total", "_part")
        .agg(
            *map(
                F.expr,
                ["count(*) AS _rows", "min(_value) AS _low", "max(_value) AS _high"],
            )
        )
        .withColumns(rank_exprs)
        .where(
            " OR ".join(
                _contains_rank(rank)
                for fraction in fractions
                for rank in _bounding_ranks(fraction)
            )
        )
        .drop("_start", "_part")
    )


def _is_oversized_bucket(data_type: DataType, limit: int) -> Column:
    """Return whether a bucket may contain more than ``limit`` distinct values."""
    width_threshold = (
        limit / 10 ** data_type.scale if isinstance(data_type, DecimalType) else 0
    )
    return F.expr(
        f"_rows > {limit} AND double(_high) - double(_low) > {width_threshold}"
    )


def find_quantile_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Sequence[float],
    max_sort_values: int = MAX_SORT_VALUES,
) -> DataFrame:
    """Find each group's quantile buckets, with at most about ``max_sort_values`` distinct values each."""
    bucketed_df = _assign_buckets(rows, keys, value_col)
    values_df = bucketed_df.selectExpr(
        "*", "0L AS _start", "CAST(NULL AS bigint) AS _total", "0 AS _part"
    )
    oversized_count = F.count_if(
        _is_oversized_bucket(rows.schema[value_col].dataType, max_sort_values)
    )
    relative_position_sql = (
        "try_divide(double(_value) - double(_low), double(_high) - double(_low))"
    )
    while True:
        buckets_df, observation = observed(
            _find_target_sub_buckets(values_df, keys, fractions),
            crowded=oversized_count,
        )
        buckets_df = stage(buckets_df)
        if not observation.get["crowded"]:
            return buckets_df
        sub_bucket = F.expr(f"floor({relative_position_sql} * {_SPLITS_PER_BUCKET})")
        values_df = _filter_to_buckets(bucketed_df, buckets_df, keys).withColumn(
            "_part", sub_bucket
        )


def _interpolate_quantile(name: str, fraction: float) -> Column:
    lower_sql, upper_sql = (
        f"max(if({_contains_rank(rank)}, _value, NULL))"
        for rank in _bounding_ranks(fraction)
    )
    weight_sql = f"CAST(({fraction} * (max(_total) - 1)) % 1 AS decimal(9, 8))"
    return F.expr(
        f"CAST({lower_sql} + {weight_sql} * ({upper_sql} - {lower_sql}) AS double) AS `{name}`"
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    max_sort_values: int = MAX_SORT_VALUES,
) -> DataFrame:
    """Return the keys and one column per entry in ``fractions`` for each group with non-null values.

    Quantile ``p`` of ``n`` finite values is linearly interpolated at position ``p * (n - 1)``
    in sorted order. Decimal columns use decimal arithmetic.
    """
    buckets_df = find_quantile_buckets(
        rows, keys, value_col, list(fractions.values()), max_sort_values
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_start").orderBy("_value")
    )
    counts_df = (
        _filter_to_buckets(_assign_buckets(rows, keys, value_col), buckets_df, keys)
        .groupBy(*keys, "_start", "_total", "_value")
        .agg(F.expr("count(*) AS _rows"))
    )
    # Only a few bounded buckets remain per group, so the window and aggregation can share a shuffle.
    return (
        (counts_df.repartition(*keys) if keys else counts_df)
        .withColumn("_first", cumulative_count + F.expr("_start - _rows"))
        .groupBy(*keys)
        .agg(
            *(
                _interpolate_quantile(name, fraction)
                for name, fraction in fractions.items()
            )
        )
    )


def summarize(
    rows: DataFrame, keys: Sequence[str], /, *aggregates: Column, **quantiles: Quantile
) -> DataFrame:
    """Compute ``groupBy(keys).agg(aggregates)`` plus a column for each of the exact ``quantiles``."""
    fractions_by_column = defaultdict(dict)
    for name, (column, fraction) in quantiles.items():
        fractions_by_column[column][name] = fraction
    summary_dfs = [
        exact_quantiles(rows, keys, *spec) for spec in fractions_by_column.items()
    ]
    if aggregates:
        summary_dfs.insert(0, rows.groupBy(*keys).agg(*aggregates))
    return (
        full_outer_join_all(keys, *summary_dfs)
        if len(summary_dfs) > 1
        else summary_dfs[0]
    )
