"""Row numbering and id generation without moving a whole table or group into one partition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.session import get_parallelism

# Buckets are hash-partitioned, so many are needed per task to balance the load.
_ID_BUCKETS_PER_TASK = 16


def _prune_to_page_days(
    df: DataFrame, timestamp_col: str, offset: int, limit: int, newest_first: bool
) -> tuple[DataFrame, int]:
    """Return the rows from the days the page spans, and the number of rows preceding those days.

    The date filters are pushed down to the scan. Rows with a null timestamp sort last.
    """

    def is_through_day(day: date) -> Column:
        boundary = F.date_add(F.lit(day), 0 if newest_first else 1)
        return (
            F.col(timestamp_col) >= boundary
            if newest_first
            else F.col(timestamp_col) < boundary
        )

    daily_counts_df = df.groupBy(F.to_date(timestamp_col).alias("day")).count().dropna()
    cumulative_count = 0
    skipped_count = 0
    remaining_df = df
    for day, count in daily_counts_df.orderBy(
        "day", ascending=not newest_first
    ).collect():
        cumulative_count += count
        if cumulative_count <= offset:
            skipped_count = cumulative_count
            remaining_df = df.where(~is_through_day(day) | F.isnull(timestamp_col))
        elif cumulative_count >= offset + limit:
            return remaining_df.where(is_through_day(day)), skipped_count
    return remaining_df, skipped_count


def paginate_by_time(
    df: DataFrame,
    timestamp_col: str,
    tie_breakers: Sequence[Column],
    limit: int,
    newest_first: bool = True,
    offset: int = 0,
) -> DataFrame:
    """Return the ``limit`` newest or oldest rows after ``offset``, with a 1-based ``position``.

    ``tie_breakers`` order rows with equal timestamps. Every task sends its top rows to a single
    task, which is expensive with many tasks or a large offset, so the input is first pruned to
    the days the page spans.
    """
    df, skipped_count = _prune_to_page_days(
        df, timestamp_col, offset, limit, newest_first
    )
    sort_order = [
        (
            F.desc_nulls_last(timestamp_col)
            if newest_first
            else F.asc_nulls_last(timestamp_col)
        ),
        *tie_breakers,
    ]
    position = F.row_number().over(Window.orderBy(*sort_order)) + skipped_count
    top_df = df.orderBy(*sort_order).limit(offset - skipped_count + limit)
    return top_df.select(position.alias("position"), "*").where(
        F.col("position") > offset
    )


def with_descending_row_number(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tie_breakers: Sequence[Column],
) -> DataFrame:
    """Add a 1-based ``position`` within each group, ordered newest first, then by ``tie_breakers``.

    Equivalent to ``row_number``, but scales to any group size. Each hour of a group is numbered
    separately and offset by the row count of later hours. The input is scanned twice and shuffled once.
    """
    hour = F.struct(
        F.to_date(timestamp_col).alias("day"), F.hour(timestamp_col).alias("hour")
    )
    sliced_df = df.withColumn("_slice", F.struct(*keys, hour.alias("_hour")))
    group_cols = [F.col("_slice")[key] for key in keys]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(F.desc("_slice._hour"))
    )
    counts_df = sliced_df.groupBy("_slice").count()
    offsets_df = counts_df.select(
        "_slice", (cumulative_count - F.col("count")).alias("_ahead")
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy("_slice").orderBy(F.desc(timestamp_col), *tie_breakers)
    )
    position = (F.col("_ahead") + slice_row_number).alias("position")
    return sliced_df.join(offsets_df.hint("merge"), "_slice").select(
        *df.columns, position
    )


def with_new_ids(df: DataFrame, identity: Sequence[str], after: int) -> DataFrame:
    """Assign each row a unique ``id`` above ``after``. ``identity`` must uniquely identify each row.

    Rows are hashed into buckets with interleaved id sequences, which avoids a global sort and
    keeps ids deterministic across task retries. The ids may have gaps near the end of the range.
    """
    num_buckets = _ID_BUCKETS_PER_TASK * get_parallelism(df.sparkSession)
    hashed_df = df.withColumn("_hash", F.xxhash64(*identity))
    bucketed_df = hashed_df.selectExpr("*", f"pmod(_hash, {num_buckets}) AS _lane")
    row_index_sql = f"row_number() OVER (PARTITION BY _lane ORDER BY _hash, {', '.join(identity)}) - 1"
    new_id = F.expr(f"{after + 1}L + _lane + {num_buckets}L * ({row_index_sql})")
    return bucketed_df.withColumn("id", new_id).drop("_hash", "_lane")
