"""Entry points for jobs that process raw listings."""

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.moments import as_utc
from arpent.plans.collection.cards import extract_raw_listings
from arpent.plans.listings import fields, levels, refresh, site_files
from arpent.plans.listings.loading import PUBLISHED_LISTINGS, load_layers
from arpent.sources.formats import CSV
from arpent.sources.inputs import read_table
from arpent.sources.store import open_store


def _read_scraped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scraped_listings")


def listing_amounts_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw listing's displayed price, area, price per m² and room count as numbers."""
    amounts = fields.parse_displayed_amounts()
    return (
        _read_scraped_listings(spark, data_dir)
        .withColumns(amounts)
        .select("id", *amounts)
    )


def listing_type_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw listing's property type and flag out-of-scope types."""
    property_type = fields.normalize_property_type("type", "details").alias("type")
    types_df = _read_scraped_listings(spark, data_dir).select("id", property_type)
    return types_df.withColumn("excluded", fields.is_out_of_scope("type"))


def listing_place_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw listing's location and resolve its Paris postal code, if any."""
    location = fields.normalize_location("localisation").alias("localisation")
    locations_df = _read_scraped_listings(spark, data_dir).select("id", location)
    return locations_df.withColumn(
        "code_paris", fields.resolve_paris_postal_code("localisation")
    )


def listing_details_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract amounts from each raw listing's free-text description."""
    raw_df = _read_scraped_listings(spark, data_dir)
    amounts = fields.extract_amounts_from_text("details")
    return raw_df.withColumns(amounts).select("id", *amounts)


def listings_source_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Merge the five sites' listing files into one CSV, tagged by site.

    Reads ``<site>.csv`` from ``csv_dir`` if given; otherwise first lands them from raw listings.
    """
    store = open_store(spark, store_dir)
    if csv_dir:
        paths = {site: f"{csv_dir}/{site}.csv" for site in site_files.SITE_COLUMNS}
    else:
        paths = site_files.land_site_files(
            _read_scraped_listings(spark, data_dir), store
        )
    with store.transaction() as txn:
        txn.replace(
            site_files.MERGED_LISTINGS, site_files.merge_site_files(spark, paths), CSV
        )
    return store.read(site_files.MERGED_LISTINGS)


def listings_master(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Build the master layer: typed, deduplicated listings, excluding out-of-scope types."""
    store = open_store(spark, store_dir)
    with store.transaction() as txn:
        refresh.write_master(txn, _read_scraped_listings(spark, data_dir))
    return store.read(refresh.MASTER)


def listings_golden(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    new_master: bool = True,
) -> DataFrame:
    """Build the golden layer (complete Paris listings) from a rebuilt or existing master layer."""
    store = open_store(spark, store_dir)
    with store.transaction() as txn:
        if new_master:
            refresh.write_master(txn, _read_scraped_listings(spark, data_dir))
        refresh.write_golden(txn)
    return store.read(refresh.GOLDEN)


def listings_refresh(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rebuild all listing layers and return the golden listings with anomalies removed."""
    store = open_store(spark, store_dir)
    refresh.refresh_layers(_read_scraped_listings(spark, data_dir), store)
    return store.read(refresh.GOLDEN)


def captured_listings_refresh(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rebuild all listing layers directly from the scraped pages and return the golden listings."""
    store = open_store(spark, store_dir)
    refresh.refresh_layers(
        extract_raw_listings(read_table(spark, data_dir, "listing_pages")), store
    )
    return store.read(refresh.GOLDEN).drop("id")


def listings_table_load(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Refresh the listing layers, append each to its table and report counts by layer and site."""
    store = open_store(spark, store_dir).start_from(data_dir, PUBLISHED_LISTINGS)
    refresh.refresh_layers(_read_scraped_listings(spark, data_dir), store)
    return load_layers(store, loaded_at=as_utc())


def listings_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per site, the raw listings dropped at each cleaning step and those retained."""
    return levels.audit_by_source(_read_scraped_listings(spark, data_dir))


def listings_postal_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing coverage by Paris postal code."""
    return levels.count_by_postal_code(_read_scraped_listings(spark, data_dir))
