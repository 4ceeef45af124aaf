"""Union-based operators for combining multiple DataFrames without a join."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(join_keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join any number of DataFrames in a single shuffle.

    Each input must have at most one row per join key. Null keys match each other. With no join
    keys, single-row DataFrames are merged into one row.
    """
    unioned = union_by_name(dfs)
    value_cols = [c for c in unioned.columns if c not in join_keys]
    return unioned.groupBy(*join_keys).agg(
        *(F.expr(f"max(`{c}`) AS `{c}`") for c in value_cols)
    )
