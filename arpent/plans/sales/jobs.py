"""Job entry points for cleaning, auditing and loading sale records."""

from pyspark.sql import DataFrame, SparkSession

from arpent.plans.collection.sale_files import list_delivered_files, land_sale_files
from arpent.plans.sales import cleaning
from arpent.plans.sales.loading import SALES_TABLE, load_sales
from arpent.sources.inputs import read_table
from arpent.sources.store import open_store


def sales_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    csv_dir: str | None = None
) -> DataFrame:
    """Clean the yearly sale files and return the deduplicated flat sales.

    Reads the files in ``csv_dir`` if given. Otherwise the sale records are landed again, since
    any year may have new records.
    """
    store = open_store(spark, store_dir)
    if csv_dir:
        paths = list_delivered_files(spark, csv_dir)
    else:
        paths = land_sale_files(
            read_table(spark, data_dir, "sale_records"), store, force=True
        )
    cleaning.publish_clean_sales(
        cleaning.read_yearly_files(spark, paths), paths.keys(), store
    )
    return store.read(cleaning.CLEAN_SALES)


def sales_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the kept and dropped records in each yearly file, broken down by drop reason."""
    return cleaning.count_drop_reasons(read_table(spark, data_dir, "sale_records"))


def sales_table_load(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    clean_first: bool = True
) -> DataFrame:
    """Append clean sales to the sales table and return a load report per year.

    If ``clean_first`` is false, the last published clean sales are loaded.
    """
    store = open_store(spark, store_dir).start_from(data_dir, SALES_TABLE)
    if clean_first:
        raw_df = read_table(spark, data_dir, "sale_records")
        years = [
            row.file_year for row in raw_df.select("file_year").distinct().collect()
        ]
        cleaning.publish_clean_sales(raw_df, years, store)
    return load_sales(store.read(cleaning.CLEAN_SALES), store)
