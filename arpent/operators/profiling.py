"""Per-group data profiling of raw string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.parsing import parse_dot_decimal
from arpent.functions.text import is_placeholder
from arpent.operators.combine import full_outer_join_all, union_by_name
from arpent.operators.quantiles import Quantile, summarize
from arpent.sources.workspace import stage

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_SIZE_LOG2 = 15
# Longer values are grouped by a prefix of this length plus a digest of the full value.
_PREFIX_CHARS = 64


def _unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(keys), list(columns), "column_name", "value")


def value_frequencies(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` per group, ``column_name`` and ``value``, counting null as a value."""
    unpivoted_df = _unpivot_columns(df, keys, columns)
    return unpivoted_df.groupBy(*keys, "column_name", "value").agg(
        F.expr("count(*) AS n_rows")
    )


def ranked_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], top: int | None = None
) -> DataFrame:
    """Rank each categorical column's values by descending frequency, optionally limited to ``top``."""
    group_cols = [*keys, "column_name"]
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc("n_rows"), F.asc_nulls_last("value")
    )
    ranked_df = value_frequencies(df, keys, columns).select(
        *group_cols, F.row_number().over(window).alias("position"), "value", "n_rows"
    )
    return ranked_df if top is None else ranked_df.where(F.col("position") <= top)


def _column_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return counts per group and column, with the mode's prefix (``head``) and truncation flag (``is_cut``)."""
    value = F.col("value")
    prefix = F.substring("value", 1, _PREFIX_CHARS)
    long_value_summary = F.struct(
        F.unhex(F.sha2(value, 256)).alias("digest"),
        is_placeholder(value).alias("is_placeholder"),
    )
    sort_key_sql = "struct(-count AS rarity, head, whole IS NOT NULL AS is_cut)"
    mode_sql = f"min(if(head IS NULL, NULL, {sort_key_sql}))"
    return (
        _unpivot_columns(df, keys, columns)
        .withColumns(
            {"head": prefix, "whole": F.when(prefix != value, long_value_summary)}
        )
        .groupBy(*keys, "column_name", "head", "whole")
        .count()
        .withColumn(
            "is_placeholder", F.coalesce("whole.is_placeholder", is_placeholder("head"))
        )
        .groupBy(*keys, "column_name")
        .agg(
            F.expr("sum(if(head IS NULL, count, 0)) AS nulls"),
            F.expr("sum(if(is_placeholder, count, 0)) AS placeholders"),
            F.expr("count(head) AS distinct_values"),
            F.expr(f"{mode_sql}.head AS head"),
            F.expr(f"{mode_sql}.is_cut AS is_cut"),
            F.expr(f"-{mode_sql}.rarity AS top_count"),
        )
    )


def _top_values(df: DataFrame, keys: Sequence[str], counts_df: DataFrame) -> DataFrame:
    """Return the untruncated ``top_value`` for each staged ``_column_counts`` row that has one.

    Only columns with a truncated mode are rescanned, and only values with its prefix are shuffled.
    """
    group_cols = [*keys, "column_name"]
    untruncated_df = counts_df.where("NOT is_cut").select(
        *group_cols, F.col("head").alias("top_value")
    )
    truncated_df = counts_df.where("is_cut")
    columns = [
        row.column_name
        for row in truncated_df.select("column_name").distinct().collect()
    ]
    if not columns:
        return untruncated_df
    unpivoted_df = _unpivot_columns(df, keys, columns).withColumn(
        "head", F.substring("value", 1, _PREFIX_CHARS)
    )
    join_condition = F.expr(
        " AND ".join(
            f"cell.`{name}` <=> cut.`{name}`" for name in (*group_cols, "head")
        )
    )
    return untruncated_df.union(
        unpivoted_df.alias("cell")
        .join(truncated_df.alias("cut"), join_condition, "left_semi")
        .groupBy(*group_cols, "value")
        .count()
        .groupBy(*group_cols)
        .agg(F.expr("min(struct(-count AS rarity, value)).value AS top_value"))
    )


def text_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile nulls, placeholders, cardinality, mode and duplicate rows per group and column.

    Long values and full rows are compared by SHA-256 digest, so counting shuffles no long strings.
    """
    column_stats_df = stage(_column_counts(df, keys, columns))
    row_digest = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
    group_stats_df = (
        df.groupBy(*keys, row_digest)
        .agg(F.expr("count(*) AS _copies"))
        .groupBy(*keys)
        .agg(
            F.expr("sum(_copies) AS n_rows"),
            F.expr("sum(_copies - 1) AS duplicate_rows"),
        )
        .withColumn("column_name", F.explode(F.lit(list(columns))))
    )
    count_cols = [
        "n_rows",
        "nulls",
        "placeholders",
        "distinct_values",
        "top_count",
        "duplicate_rows",
    ]
    summary_dfs = (
        column_stats_df,
        _top_values(df, keys, column_stats_df),
        group_stats_df,
    )
    profile_df = full_outer_join_all([*keys, "column_name"], *summary_dfs).fillna(
        0, count_cols
    )
    return profile_df.selectExpr(
        *keys,
        "column_name",
        "n_rows",
        "nulls",
        "placeholders",
        "nulls + placeholders AS problems",
        "distinct_values",
        "top_value",
        "top_count",
        "duplicate_rows",
    )


def numeric_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute counts, min, max, exact quartiles, mean and sample stddev per group and column."""
    group_cols = [*keys, "column_name"]
    parsed_df = stage(
        df.select(
            *keys, *(parse_dot_decimal(F.col(name)).alias(name) for name in columns)
        )
    )
    profile_df = summarize(
        parsed_df.unpivot(list(keys), list(columns), "column_name", "value"),
        group_cols,
        F.expr("count(value) AS n_numbers"),
        F.expr("count_if(value IS NULL OR value = 0) AS missing_or_zero"),
        F.expr("count_if(value > 0) AS positive"),
        F.expr("min(value) AS minimum"),
        F.expr("max(value) AS maximum"),
        F.expr("avg(value) AS mean"),
        F.expr("stddev_samp(value) AS stddev"),
        q1=Quantile("value", 0.25),
        median=Quantile("value", 0.5),
        q3=Quantile("value", 0.75),
    )
    return profile_df.select(
        *group_cols,
        "n_numbers",
        "missing_or_zero",
        "positive",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
        "mean",
        "stddev",
    )


def estimate_cardinality(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return exact non-null and approximate distinct counts, per group and overall (null key).

    A single pass builds a fixed-size HLL sketch per group and column; the overall rows merge them.
    """
    count_exprs = [f"count(`{name}`) AS `{name}_count`" for name in columns]
    # Hash the values first because the sketch ignores empty strings.
    sketch_exprs = [
        f"hll_sketch_agg(if(`{name}` IS NULL, NULL, xxhash64(`{name}`)), {_SKETCH_SIZE_LOG2})"
        f" AS `{name}`"
        for name in columns
    ]
    group_stats_df = df.groupBy(key).agg(*map(F.expr, count_exprs + sketch_exprs))
    overall_stats_df = group_stats_df.selectExpr(
        *(f"coalesce(sum(`{name}_count`), 0) AS `{name}_count`" for name in columns),
        *(f"hll_union_agg(`{name}`) AS `{name}`" for name in columns),
    )
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, `{name}_count` AS non_null,"
        f" hll_sketch_estimate(`{name}`) AS distinct_estimate)"
        for name in columns
    )
    return union_by_name([group_stats_df, overall_stats_df]).selectExpr(
        key, f"inline(array({structs_sql}))"
    )
