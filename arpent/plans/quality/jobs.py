"""Job entry points for data profiling and quality checks."""

from pyspark.sql import DataFrame, SparkSession

from arpent.operators import profiling
from arpent.operators.combine import union_by_name
from arpent.plans.quality import anomalies
from arpent.plans.quality.constraints import build_constraint_report
from arpent.sources.inputs import read_table
from arpent.sources.store import open_store
from arpent.sources.tables import SALE_RECORD_COLUMNS

_NUMERIC_SALE_COLUMNS = (
    "valeur_fonciere",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
)
_LISTING_COLUMNS = (
    "source",
    "type",
    "prix",
    "surface",
    "nb_pieces",
    "localisation",
    "details",
    "prix_m2",
)


def sale_records_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each raw yearly sales file."""
    records = read_table(spark, data_dir, "sale_records")
    return profiling.text_profile(records, ["file_year"], SALE_RECORD_COLUMNS)


def sale_records_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale column's cardinality, per file and overall, without shuffling values."""
    records = read_table(spark, data_dir, "sale_records")
    return profiling.estimate_cardinality(records, "file_year", SALE_RECORD_COLUMNS)


def sale_records_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize numeric column distributions per yearly file, to help set cleaning thresholds."""
    records = read_table(spark, data_dir, "sale_records")
    return profiling.numeric_profile(records, ["file_year"], _NUMERIC_SALE_COLUMNS)


def sale_records_value_counts(
    spark: SparkSession, data_dir: str, *, postal_codes: int = 20
) -> DataFrame:
    """Rank transaction types, property types and top postal codes by frequency per yearly file."""
    records = read_table(spark, data_dir, "sale_records")
    type_counts = profiling.ranked_values(
        records, ["file_year"], ["nature_mutation", "type_local"]
    )
    code_counts = profiling.ranked_values(
        records, ["file_year"], ["code_postal"], top=postal_codes
    )
    return union_by_name([type_counts, code_counts])


def scraped_listings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw scraped listings."""
    listings = read_table(spark, data_dir, "scraped_listings")
    return profiling.text_profile(listings, [], _LISTING_COLUMNS)


def sales_anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List anomalous stored sales, with one row per rule violation."""
    return anomalies.find_sale_anomalies(read_table(spark, data_dir, "flat_sales"))


def sales_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous stored sales per rule."""
    return anomalies.count_sale_anomalies(read_table(spark, data_dir, "flat_sales"))


def listings_anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List anomalous published listings, with one row per rule violation."""
    return anomalies.find_listing_anomalies(
        read_table(spark, data_dir, "published_listings")
    )


def listings_anomaly_delete(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete anomalous published listings and report the counts per rule."""
    store = open_store(spark, store_dir).start_from(data_dir, "published_listings")
    return anomalies.delete_anomalous_listings(store, "published_listings")


def account_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account and history rows that violate each declared constraint."""
    tables = ("accounts", "prediction_history", "address_history")
    return build_constraint_report(
        *(read_table(spark, data_dir, name) for name in tables)
    )
