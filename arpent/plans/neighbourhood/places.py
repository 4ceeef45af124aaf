"""Build a deduplicated catalogue of named, geolocated places from OSM and transit stop data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.geo import is_valid_point
from arpent.functions.json_values import (
    integer_at,
    list_at,
    number_at,
    parse_document,
    text_at,
)
from arpent.functions.text import empty_to_null
from arpent.operators.combine import union_by_name
from arpent.operators.evaluation import evaluate_once
from arpent.sources.workspace import stage

SOURCE_TABLES = ("map_elements", "open_data_files")

# Values of the amenity tag that classify a place as a school or a health service.
_EDUCATION = ("school", "college", "university", "kindergarten", "childcare")
_HEALTH = ("doctors", "dentist", "pharmacy", "clinic", "hospital")

_UNNAMED_STOP = "Arrêt sans nom"
_UNKNOWN_MODE = "Transport"


def _get_tag(key: str) -> Column:
    return F.expr(f"nullif(tags['{key}'], '')")


def extract_map_places(elements: DataFrame) -> DataFrame:
    """Extract shops, schools and health services, keeping each element's first valid version."""
    shop = _get_tag("shop")
    amenity = _get_tag("amenity")
    is_shop = shop != "vacant"
    is_school = amenity.isin(*_EDUCATION)
    category = (
        F.when(is_shop, "commerce")
        .when(is_school, "education")
        .when(amenity.isin(*_HEALTH), "sante")
    )
    subcategory = F.coalesce(
        F.when(is_shop, shop).when(is_school, _get_tag("school:FR")), amenity
    )
    versions = elements.select(
        "type",
        "id",
        "row_id",
        F.coalesce(_get_tag("name"), _get_tag("brand"), _get_tag("operator")).alias(
            "nom"
        ),
        category.alias("categorie"),
        subcategory.alias("sous_categorie"),
        F.expr("if(center IS NULL, lat, center.lat) AS latitude"),
        F.expr("if(center IS NULL, lon, center.lon) AS longitude"),
    )
    first_version = (
        "min_by(struct(nom, categorie, sous_categorie, latitude, longitude), row_id)"
    )
    return (
        evaluate_once(versions)
        .where("nom IS NOT NULL AND categorie IS NOT NULL")
        .where(is_valid_point("latitude", "longitude"))
        # Selecting a version requires a sort, so deduplicate the many identical fetches first.
        .groupBy(*versions.drop("row_id").columns)
        .agg(F.expr("min(row_id) AS row_id"))
        .groupBy("type", "id")
        .agg(F.expr(f"{first_version} AS place"))
        .select(F.expr("concat('osm:', type, ':', id) AS place_id"), "place.*")
    )


def _explode_entries(files: DataFrame, dataset: str, path: str) -> DataFrame:
    """Explode a dataset's JSON arrays at ``path`` into (``file_id``, ``index``, ``entry``) rows."""
    entries = F.posexplode(list_at(parse_document(F.col("body")), path)).alias(
        "index", "entry"
    )
    return files.where(F.col("dataset") == dataset).select("file_id", entries)


def _modes_label() -> Column:
    joined = empty_to_null(F.array_join("modes", ", "))
    return F.coalesce(joined, F.lit(_UNKNOWN_MODE)).alias("sous_categorie")


def transit_stops(files: DataFrame) -> DataFrame:
    """Aggregate stop-line records by stop, using the first record's name and coordinates."""

    def get_coordinate(axis: str) -> Column:
        paths = (f"$.pointgeo.{axis}", f"$.stop_{axis}")
        return F.coalesce(*(number_at("entry", path) for path in paths))

    records = _explode_entries(files, "stop_lines", "$.results").select(
        "file_id",
        "index",
        *(
            text_at("entry", f"$.{key}").alias(key)
            for key in ("stop_id", "mode", "shortname")
        ),
        F.coalesce(text_at("entry", "$.stop_name"), F.lit(_UNNAMED_STOP)).alias("nom"),
        get_coordinate("lat").alias("latitude"),
        get_coordinate("lon").alias("longitude"),
    )
    place_id = (
        "coalesce(stop_id, format_string('%s:%.6f:%.6f', nom, latitude, longitude))"
    )
    return (
        evaluate_once(records)
        .where(is_valid_point("latitude", "longitude"))
        .groupBy(F.expr(f"{place_id} AS place_id"))
        .agg(
            F.expr("min(struct(file_id, index, nom, latitude, longitude)) AS first"),
            F.expr("sort_array(collect_set(mode)) AS modes"),
            F.expr("sort_array(collect_set(shortname)) AS lignes"),
        )
        .select(
            "place_id",
            "first.nom",
            _modes_label(),
            "modes",
            "lignes",
            "first.latitude",
            "first.longitude",
        )
    )


def _extract_names(path: str, *keys: str) -> Column:
    """Return sorted distinct names from the array at ``path``, coalescing ``keys`` per object."""
    names = F.transform(
        list_at("entry", path),
        lambda item: F.coalesce(*(text_at(item, f"$.{k}") for k in keys)),
    )
    return F.coalesce(F.sort_array(F.array_distinct(F.array_compact(names))), F.array())


def stop_areas(files: DataFrame) -> DataFrame:
    """Return one row per stop with coordinates in each transit API nearby-stop response."""

    def get_stop_field(key: str) -> Column:
        return F.coalesce(
            text_at("entry", f"$.stop_area.{key}"), text_at("entry", f"$.{key}")
        )

    stops = _explode_entries(files, "stop_areas", "$.places_nearby").withColumn(
        "modes", _extract_names("$.stop_area.commercial_modes", "name")
    )
    return stops.select(
        "file_id",
        F.expr("index + 1 AS position"),
        get_stop_field("id").alias("place_id"),
        F.coalesce(get_stop_field("name"), F.lit(_UNNAMED_STOP)).alias("nom"),
        _modes_label(),
        "modes",
        _extract_names("$.stop_area.lines", "code", "name").alias("lignes"),
        number_at("entry", "$.stop_area.coord.lat").alias("latitude"),
        number_at("entry", "$.stop_area.coord.lon").alias("longitude"),
        F.coalesce(integer_at("entry", "$.distance"), F.lit(0)).alias(
            "distance_metres"
        ),
    ).where("latitude IS NOT NULL AND longitude IS NOT NULL")


def distinct_stop_areas(files: DataFrame) -> DataFrame:
    """Deduplicate ``stop_areas`` by ID, keeping the first occurrence and all stops with no ID."""
    stops = stop_areas(files)
    detail_cols = stops.drop(
        "file_id", "position", "place_id", "distance_metres"
    ).columns
    fallback_key = F.when(F.isnull("place_id"), F.struct("file_id", "position"))
    first_record = F.min_by(
        F.struct(*detail_cols), F.struct("file_id", "position")
    ).alias("first")
    return (
        stops.groupBy("place_id", fallback_key)
        .agg(first_record)
        .select("place_id", "first.*")
    )


def _union_stops(places: DataFrame, stops: DataFrame) -> DataFrame:
    return union_by_name([places, stops.withColumn("categorie", F.lit("transport"))])


def build_catalogue(elements: DataFrame, files: DataFrame) -> DataFrame:
    """Union OSM places with stops (category 'transport'). Only stops have modes and lines."""
    return _union_stops(extract_map_places(elements), transit_stops(files))


class Catalogue(NamedTuple):
    """The available places, the source used for transit stops, and the unavailable place types."""

    places: DataFrame
    transport_source: str | None
    unavailable: list[str]


def build_available_catalogue(
    elements: DataFrame, files: DataFrame, stop_sources: Sequence[str]
) -> Catalogue:
    """Build a catalogue like ``build_catalogue``, using the first non-empty source of stops.

    Place types with no data are listed in ``unavailable`` as 'transports' or 'equipements'.
    """
    readers = {"stop_areas": distinct_stop_areas, "stop_lines": transit_stops}
    for source in stop_sources:
        stops = stage(readers[source](files))
        if not stops.isEmpty():
            break
    else:
        source = None
    places = stage(extract_map_places(elements))
    missing = {"transports": source is None, "equipements": places.isEmpty()}
    unavailable = [name for name, is_missing in missing.items() if is_missing]
    return Catalogue(_union_stops(places, stops), source, unavailable)
