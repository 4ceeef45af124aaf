"""Job entry points for addresses, places and district shops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.plans.accounts.tables import ACCOUNTS, ADDRESSES, SURROUNDINGS
from arpent.plans.neighbourhood import geocoding, places, proximity, shops
from arpent.plans.neighbourhood.description import describe_surroundings
from arpent.plans.neighbourhood.proximity import (
    LIST_COLUMNS,
    NEAREST_COUNT,
    RADIUS_METRES,
    TOTAL_COLUMNS,
)
from arpent.sources.formats import JSON_LINES
from arpent.sources.inputs import read_table, read_table_or_empty
from arpent.sources.store import open_store
from arpent.sources.tables import cast_decimals_to_double
from arpent.sources.workspace import stage


def _load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.build_catalogue(
        *(read_table(spark, data_dir, name) for name in places.SOURCE_TABLES)
    )


def _load_available_catalogue(spark: SparkSession, data_dir: str) -> places.Catalogue:
    tables = (
        read_table_or_empty(spark, data_dir, name) for name in places.SOURCE_TABLES
    )
    return places.build_available_catalogue(*tables, ["stop_lines"])


def _filter_by_district(df: DataFrame, district: int | None) -> DataFrame:
    return df if district is None else df.where(F.col("arrondissement") == district)


def _read_stored_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "address_history")
    return cast_decimals_to_double(
        history.selectExpr("id AS address_id", "latitude", "longitude")
    )


def _resolve_requested_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = geocoding.resolve_addresses(read_table(spark, data_dir, "app_requests"))
    accepted = resolved.where("statut = 'ok'")
    return accepted.select("request_id", "adresse_normalisee", "latitude", "longitude")


def map_places_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shops, schools and health services found in the fetched OSM elements."""
    return places.extract_map_places(read_table(spark, data_dir, "map_elements"))


def transit_stops_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transit stops with the modes and lines that serve them."""
    return places.transit_stops(read_table(spark, data_dir, "open_data_files"))


def transit_stop_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stops in the transit API's nearby-stop responses."""
    return places.stop_areas(read_table(spark, data_dir, "open_data_files"))


def district_shop_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's shop counts, in total and per 10,000 inhabitants."""
    return shops.compute_shop_indicators(read_table(spark, data_dir, "open_data_files"))


def district_shop_scores(
    spark: SparkSession, data_dir: str, *, district: int | None = None
) -> DataFrame:
    """Score all districts by relative shop density, then optionally filter to one district."""
    return _filter_by_district(
        shops.compute_shop_scores(district_shop_indicators(spark, data_dir)), district
    )


def district_shop_counts(
    spark: SparkSession, data_dir: str, *, district: int | None = None
) -> DataFrame:
    """Count bakeries, supermarkets and other everyday shops for one or all districts."""
    return _filter_by_district(
        shops.compute_shop_counts(read_table(spark, data_dir, "open_data_files")),
        district,
    )


def address_geocode(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Resolve address requests and append accepted addresses to their users' history."""
    store = open_store(spark, store_dir).start_from(data_dir, ACCOUNTS, ADDRESSES)
    resolved = geocoding.resolve_addresses(read_table(spark, data_dir, "app_requests"))
    responses = stage(geocoding.flag_saved(resolved, store.read(ACCOUNTS)))
    with store.transaction() as txn:
        geocoding.record_addresses(responses, txn)
    return responses.drop("user_id", "received_at")


def address_nearby_places(
    spark: SparkSession, data_dir: str, *, radius_metres: float = RADIUS_METRES
) -> DataFrame:
    """List the places near each stored address, ranked by distance within each category."""
    addresses = _read_stored_addresses(spark, data_dir)
    return proximity.find_nearby_places(
        addresses, _load_catalogue(spark, data_dir), radius_metres
    )


def address_nearby_totals(
    spark: SparkSession, data_dir: str, *, radius_metres: float = RADIUS_METRES
) -> DataFrame:
    """Count the places near each stored address by category."""
    addresses = _read_stored_addresses(spark, data_dir)
    totals = proximity.count_nearby_places(
        addresses, _load_catalogue(spark, data_dir), radius_metres
    )
    return totals.select("address_id", *TOTAL_COLUMNS)


def address_surroundings_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    radius_metres: float = RADIUS_METRES,
    nearest: int = NEAREST_COUNT,
) -> DataFrame:
    """Write a JSON surroundings document for each accepted address request.

    A missing place source doesn't fail the job; it is reported in each document's ``erreurs``.
    """
    addresses = _resolve_requested_addresses(spark, data_dir)
    catalogue = _load_available_catalogue(spark, data_dir)
    surroundings = proximity.summarize_surroundings(
        addresses, catalogue.places, radius_metres, nearest
    )
    documents = surroundings.select(
        "request_id",
        "adresse_normalisee",
        F.lit(radius_metres).alias("rayon_metres"),
        F.struct(*TOTAL_COLUMNS).alias("totaux"),
        *LIST_COLUMNS,
        F.lit(catalogue.unavailable).cast("array<string>").alias("erreurs"),
    )
    store = open_store(spark, store_dir)
    with store.transaction() as txn:
        txn.replace(SURROUNDINGS, documents, JSON_LINES)
    return store.read(SURROUNDINGS).select(
        "request_id", "adresse_normalisee", "totaux.*", *LIST_COLUMNS
    )


def address_summary_text(
    spark: SparkSession, data_dir: str, *, radius_metres: float = RADIUS_METRES
) -> DataFrame:
    """Describe the surroundings of each accepted address request in a few French sentences."""
    addresses = _resolve_requested_addresses(spark, data_dir)
    surroundings = proximity.summarize_surroundings(
        addresses, _load_catalogue(spark, data_dir), radius_metres, 1
    )
    text = describe_surroundings(radius_metres).alias("texte")
    return surroundings.select("request_id", "adresse_normalisee", text)
