"""Streaming ingestion and cleaning of sales, with incremental monthly statistics per district."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.evaluation import cached
from arpent.operators.joins import filter_new_rows
from arpent.plans.market.sold import headline_figures
from arpent.plans.sales.cleaning import IN_SCOPE_FILTER, extract_flat_sales
from arpent.sources.store import Store, Transaction
from arpent.streaming.runner import DEFAULT_STREAM_CONFIG, Pace, apply_batches

STREAMED_SALES = "streamed_sales"
MONTHLY_STATS = "monthly_district_figures"

_GROUP_COLUMNS = ["annee_vente", "mois_vente", "arrondissement"]
# Both tables are partitioned by year; undated sales are stored under year 0.
_YEAR_EXPR = "coalesce(annee_vente, 0)"
# Integer key encoding year, month and district. There are at most 1,200 keys per year.
_GROUP_KEY_EXPR = (
    f"({_YEAR_EXPR} * 100 + coalesce(mois_vente, 0)) * 100 + arrondissement"
)


def _collect_group_keys(sales: DataFrame) -> list[int]:
    return [row[0] for row in sales.selectExpr(_GROUP_KEY_EXPR).distinct().collect()]


def _get_group_years(group_keys: list[int]) -> set[int]:
    return {key // 10_000 for key in group_keys}


def _build_group_filter(group_keys: list[int]) -> str:
    return (
        f"{_GROUP_KEY_EXPR} IN ({', '.join(map(str, group_keys))})"
        if group_keys
        else "false"
    )


def _read_stored_sales(changes: Transaction, group_keys: list[int]) -> DataFrame:
    """Read the given groups' stored sales. Files are sorted by month to allow data skipping."""
    months = sorted({key // 100 % 100 for key in group_keys})
    stored_sales = changes.read(STREAMED_SALES, _get_group_years(group_keys))
    sales_in_months = stored_sales.where(
        F.col("mois_vente").isin(months) | F.isnull("mois_vente")
    )
    return sales_in_months.where(_build_group_filter(group_keys))


def _append_sales(changes: Transaction, sales: DataFrame) -> DataFrame:
    sorted_sales = sales.withColumn("year", F.expr(_YEAR_EXPR)).sortWithinPartitions(
        "year", "mois_vente"
    )
    return changes.append(STREAMED_SALES, sorted_sales, partition_by="year")


def _add_new_sales(changes: Transaction, batch: DataFrame) -> DataFrame:
    """Deduplicate the batch, then append and return the sales that aren't already stored."""
    if not changes.has(STREAMED_SALES):
        return _append_sales(changes, batch.distinct())
    with cached(batch.distinct()) as incoming_sales:
        stored_sales = _read_stored_sales(changes, _collect_group_keys(incoming_sales))
        return _append_sales(
            changes, filter_new_rows(incoming_sales, stored_sales, batch.columns)
        )


def absorb_sales(changes: Transaction, records: DataFrame) -> None:
    """Append a batch's new sales and recompute statistics for affected month-district groups only."""
    group_keys = _collect_group_keys(
        _add_new_sales(changes, extract_flat_sales(records))
    )
    stats = headline_figures(
        _read_stored_sales(changes, group_keys).dropna(subset=_GROUP_COLUMNS),
        _GROUP_COLUMNS,
    )
    if changes.has(MONTHLY_STATS):
        stored_stats = changes.read(MONTHLY_STATS, _get_group_years(group_keys))
        stats = stats.unionByName(
            stored_stats.where(f"NOT {_build_group_filter(group_keys)}")
        )
    changes.replace_partitions(
        MONTHLY_STATS, stats.withColumn("year", F.expr(_YEAR_EXPR)), "year"
    )


def ingest_sales(
    records: DataFrame, store: Store, config: Pace = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Ingest new files from a stream of sale records and return the monthly statistics."""
    apply_batches(
        records.where(IN_SCOPE_FILTER), store, STREAMED_SALES, absorb_sales, config
    )
    return store.read(MONTHLY_STATS)
