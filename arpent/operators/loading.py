"""Idempotent appends to stored tables, with type casting and constraint checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.operators.combine import full_outer_join_all, union_by_name
from arpent.operators.evaluation import observed
from arpent.operators.joins import filter_new_rows
from arpent.operators.ranking import with_new_ids
from arpent.operators.rules import Rules, violates_any, broken_rules
from arpent.session import run_concurrently
from arpent.sources.store import Transaction
from arpent.sources.tables import create_small_df
from arpent.sources.workspace import stage


def not_null(*columns: str) -> dict[str, str]:
    """Build a not-null constraint for each column."""
    return {f"{name} is null": f"{name} IS NULL" for name in columns}


def max_lengths(limits: Mapping[str, int]) -> dict[str, str]:
    """Build constraints that reject strings longer than their column's character limit."""
    return {
        f"{name} exceeds {limit} characters": f"length({name}) > {limit}"
        for name, limit in limits.items()
    }


def fits_type(data_type: str, *columns: str) -> dict[str, str]:
    """Build constraints that reject numbers outside the range of ``data_type``."""
    return {
        f"{name} is out of range": f"{name} IS NOT NULL AND try_cast({name} AS {data_type}) IS NULL"
        for name in columns
    }


def fingerprint(df: DataFrame) -> str:
    """Return a short content fingerprint that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    checksum_sql = f"sum(CAST(xxhash64({hash_args}) AS decimal(28, 0)))"
    count, checksum = df.selectExpr("count(*)", checksum_sql).first()
    return f"{count}_{checksum or 0}"


def _id_watermark_key(table: str) -> str:
    return f"highest id of {table}"


def reserve_ids(changes: Transaction, table: str, *references: DataFrame) -> int:
    """Return the id watermark: the highest id ever used in the table or found in ``references``.

    The watermark is computed once and then stored. Call this before the first delete so that the
    ids of deleted rows are never reused.
    """
    if changes.mark(_id_watermark_key(table)) is None:
        ids_df = union_by_name(
            df.toDF("id") for df in (changes.read(table).select("id"), *references)
        )
        changes.set_mark(
            _id_watermark_key(table), ids_df.selectExpr("max(id)").first()[0] or 0
        )
    return changes.mark(_id_watermark_key(table))


def append_with_new_ids(
    changes: Transaction,
    table: str,
    df: DataFrame,
    identity: Sequence[str],
    partition_expr: Column | None = None,
) -> DataFrame:
    """Append rows with new ids above the id watermark, and return them with their ``id``.

    Written rows are cast to the table schema; decimal casts round half away from zero. The
    ``identity`` columns must uniquely identify each row.
    """
    id_watermark = reserve_ids(changes, table)
    with_ids_df = with_new_ids(df, identity, after=id_watermark)
    typed_df = with_ids_df.select(
        *(F.col(field.name).cast(field.dataType) for field in changes.schema(table))
    )
    typed_df, observation = observed(typed_df, highest_id=F.max("id"))
    if partition_expr is None:
        changes.append(table, typed_df)
    else:
        changes.append(
            table, typed_df.withColumn("part", partition_expr), partition_by="part"
        )
    changes.set_mark(
        _id_watermark_key(table), max(id_watermark, observation.get["highest_id"])
    )
    return with_ids_df


def append_or_reject(
    changes: Transaction,
    table: str,
    df: DataFrame,
    constraints: Rules,
    identity: Sequence[str],
) -> DataFrame:
    """Append the rows that satisfy the constraints, and return the rejected rows.

    Rejected rows are quarantined in ``<table>_rejected`` with their ``reasons``.
    """
    is_invalid = violates_any(constraints)
    invalid_df = df.where(is_invalid).withColumn("reasons", broken_rules(constraints))
    _, rejected_df = run_concurrently(
        changes.spark,
        lambda: append_with_new_ids(changes, table, df.where(~is_invalid), identity),
        lambda: changes.append(f"{table}_rejected", invalid_df),
    )
    return rejected_df


def filter_unprocessed_requests(
    changes: Transaction, ledger: str, requests_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Stage and return the requests that are not yet recorded in the ledger.

    Duplicates of a request share ``request_id`` and ``timestamp_col``. The ledger is partitioned
    by day, so only the days in this batch are scanned, regardless of their age.
    """
    requests_df = stage(requests_df)
    if not changes.has(ledger):
        return requests_df
    days = [
        day
        for (day,) in requests_df.select(F.to_date(timestamp_col)).distinct().collect()
    ]
    return stage(
        filter_new_rows(requests_df, changes.read(ledger, days), ["request_id"])
    )


def record_processed_requests(
    changes: Transaction,
    ledger: str,
    requests_df: DataFrame,
    timestamp_col: str,
    *id_cols: str,
) -> None:
    """Append requests to the ledger, storing only ``request_id``, ``id_cols`` and the day."""
    entries_df = requests_df.select(
        "request_id", *id_cols, F.to_date(timestamp_col).alias("day")
    )
    changes.append(ledger, entries_df, partition_by="day")


def stored_totals(
    changes: Transaction, table: str, key: str, *amount_cols: str
) -> DataFrame:
    """Compute pre-load totals for ``LoadResult.counts_by``, grouped by a low-cardinality ``key``.

    The same pass initializes the id watermark, so ``reserve_ids`` doesn't rescan the table.
    """
    sum_exprs = (f"sum({name}) AS {name}_before" for name in amount_cols)
    agg_exprs = ["count(*) AS rows_before", *sum_exprs, "max(id) AS id"]
    totals_df = changes.read(table).groupBy(key).agg(*map(F.expr, agg_exprs))
    rows = totals_df.collect()
    if changes.mark(_id_watermark_key(table)) is None:
        max_ids = (row.id for row in rows if row.id is not None)
        changes.set_mark(_id_watermark_key(table), max(max_ids, default=0))
    return create_small_df(changes.spark, rows, totals_df.schema.toDDL()).drop("id")


@dataclass(frozen=True)
class LoadResult:
    """The pre-load snapshot of a table, and the rows that the load appended and rejected."""

    before: DataFrame
    loaded: DataFrame
    rejected: DataFrame

    def counts_by(
        self, key: str, *amount_cols: str, stored: DataFrame | None = None
    ) -> DataFrame:
        """Return before, loaded, rejected and after row counts per ``key``, from the written files.

        ``amount_cols`` are summed over the table after the load. Pass the result of
        ``stored_totals`` as ``stored`` to read only the files written by this load.
        """
        dfs_by_part = {
            "loaded": self.loaded.select(key, *amount_cols),
            "rejected": self.rejected.select(key),
        }
        if stored is None:
            dfs_by_part["before"] = self.before.select(key, *amount_cols)
        tagged_df = union_by_name(
            df.withColumn("part", F.lit(part)) for part, df in dfs_by_part.items()
        )
        count_exprs = (
            F.expr(f"count_if(part = '{part}') AS rows_{part}") for part in dfs_by_part
        )
        sum_exprs = (
            F.expr(f"sum({name}) FILTER (WHERE part = '{part}') AS {name}_{part}")
            for name, part in product(amount_cols, dfs_by_part)
        )
        totals_df = tagged_df.groupBy(key).agg(*count_exprs, *sum_exprs)
        if stored is not None:
            totals_df = full_outer_join_all([key], stored, totals_df)
        return totals_df.fillna(0, totals_df.drop(key).columns).selectExpr(
            key,
            "rows_before",
            "rows_loaded",
            "rows_rejected",
            "rows_before + rows_loaded AS rows_after",
            *(f"{name}_before + {name}_loaded AS {name}" for name in amount_cols),
        )


def load_batch(
    changes: Transaction,
    table: str,
    batch_df: DataFrame,
    batch_key: str,
    constraints: Rules,
    identity: Sequence[str],
) -> LoadResult:
    """Load a batch with ``append_or_reject``, unless ``batch_key`` was already loaded into the table."""
    before_df = changes.read(table)
    existing_folders = set(changes.folders(table))
    batch_marker = f"batch {batch_key} of {table}"
    if changes.mark(batch_marker):
        return LoadResult(before_df, before_df.limit(0), batch_df.limit(0))
    rejected_df = append_or_reject(changes, table, batch_df, constraints, identity)
    changes.set_mark(batch_marker, 1)
    new_folders = [
        folder for folder in changes.folders(table) if folder not in existing_folders
    ]
    return LoadResult(before_df, changes.read_folders(table, new_folders), rejected_df)
