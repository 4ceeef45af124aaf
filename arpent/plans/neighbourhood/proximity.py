"""Find places within a walkable radius of addresses, using straight-line distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.errors import require_positive
from arpent.operators.joins import look_up, radius_join

RADIUS_METRES = 500
NEAREST_COUNT = 5

# Maps each place category to its (count column, nearest-places column).
CATEGORIES = {
    "transport": ("transports", "transports_les_plus_proches"),
    "commerce": ("commerces", "commerces_les_plus_proches"),
    "education": ("education", "ecoles_les_plus_proches"),
    "sante": ("sante", "sante_les_plus_proches"),
}
TOTAL_COLUMNS = [total_col for total_col, _ in CATEGORIES.values()]
LIST_COLUMNS = [list_col for _, list_col in CATEGORIES.values()]

_POINT_COLUMNS = ["latitude", "longitude"]
_HASHED_POINT_COLUMNS = ["point_hash", *_POINT_COLUMNS]
_ROUNDED_DISTANCE_SQL = "CAST(distance + 0.5D AS int)"


def _join_points_to_places(
    addresses: DataFrame, places: DataFrame, radius_metres: float
) -> DataFrame:
    """Join distinct points to nearby places, so that a repeated address is searched only once.

    The result can be grouped by ``_HASHED_POINT_COLUMNS`` without another shuffle.
    """
    points = (
        addresses.select(*_POINT_COLUMNS)
        .distinct()
        .withColumn("point_hash", F.xxhash64(*_POINT_COLUMNS))
    )
    return radius_join(points, places, radius_metres, point_key="point_hash")


def _rank_by_distance(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Add rounded ``distance_metres`` and each place's distance rank (``position``) by category."""
    window = Window.partitionBy(*keys, "categorie").orderBy(
        "distance_metres", "place_id"
    )
    with_distance = pairs.withColumn("distance_metres", F.expr(_ROUNDED_DISTANCE_SQL))
    return with_distance.withColumn("position", F.row_number().over(window))


def _category_counts() -> list[Column]:
    return [
        F.expr(f"count_if(categorie = '{category}') AS {total_col}")
        for category, (total_col, _) in CATEGORIES.items()
    ]


def find_nearby_places(
    addresses: DataFrame, places: DataFrame, radius_metres: float = RADIUS_METRES
) -> DataFrame:
    """Return one row per ``address_id`` and nearby place, ranked by distance within category."""
    pairs = radius_join(
        addresses.select("address_id", *_POINT_COLUMNS),
        places.select("place_id", "nom", "categorie", *_POINT_COLUMNS),
        radius_metres,
        point_key="address_id",
    )
    return _rank_by_distance(pairs, ["address_id"]).select(
        "address_id", "categorie", "place_id", "nom", "distance_metres", "position"
    )


def count_nearby_places(
    addresses: DataFrame, places: DataFrame, radius_metres: float = RADIUS_METRES
) -> DataFrame:
    """Add the number of nearby places per category to each address."""
    place_counts = places.groupBy(*_POINT_COLUMNS).agg(*_category_counts())
    per_point = (
        _join_points_to_places(addresses, place_counts, radius_metres)
        .groupBy(*_HASHED_POINT_COLUMNS)
        .agg(*(F.sum(total_col).alias(total_col) for total_col in TOTAL_COLUMNS))
        .drop("point_hash")
    )
    totals = look_up(addresses, per_point, _POINT_COLUMNS).fillna(0, TOTAL_COLUMNS)
    return totals.select(*addresses.columns, *TOTAL_COLUMNS)


def collect_nearby_places(
    addresses: DataFrame, places: DataFrame, radius_metres: float = RADIUS_METRES
) -> DataFrame:
    """Add category counts and ``lieux`` (all nearby places, sorted by distance) to each address."""
    entry = f"struct({_ROUNDED_DISTANCE_SQL} AS distance_metres, place_id, nom, categorie, sous_categorie)"
    per_point = (
        _join_points_to_places(addresses, places.drop("modes", "lignes"), radius_metres)
        .groupBy(*_HASHED_POINT_COLUMNS)
        .agg(*_category_counts(), F.expr(f"sort_array(collect_list({entry})) AS lieux"))
        .drop("point_hash")
    )
    enriched = look_up(addresses, per_point, _POINT_COLUMNS).fillna(0, TOTAL_COLUMNS)
    return enriched.selectExpr(
        *addresses.columns, *TOTAL_COLUMNS, "coalesce(lieux, array()) AS lieux"
    )


def summarize_surroundings(
    addresses: DataFrame,
    places: DataFrame,
    radius_metres: float = RADIUS_METRES,
    nearest: int = NEAREST_COUNT,
) -> DataFrame:
    """Add each category's count and a list of its ``nearest`` closest places to each address."""
    require_positive(nearest=nearest)
    ranked = _rank_by_distance(
        _join_points_to_places(addresses, places, radius_metres), _HASHED_POINT_COLUMNS
    )
    category_count = F.count("*").over(
        Window.partitionBy(*_HASHED_POINT_COLUMNS, "categorie")
    )
    nearest_places = ranked.withColumn("total", category_count).where(
        f"position <= {nearest}"
    )
    entry = (
        "struct(nom, sous_categorie AS type, modes, lignes, distance_metres) AS entry"
    )
    sorted_places = F.expr(
        f"sort_array(collect_list(struct(categorie, position, total, {entry})))"
    )
    per_point = (
        nearest_places.groupBy(*_HASHED_POINT_COLUMNS)
        .agg(sorted_places.alias("found"))
        .drop("point_hash")
    )
    total_exprs, list_exprs = [], []
    for category, (total_col, list_col) in CATEGORIES.items():
        category_places = f"filter(found, place -> place.categorie = '{category}')"
        total_exprs.append(
            f"coalesce(get({category_places}, 0).total, 0) AS {total_col}"
        )
        list_exprs.append(f"coalesce({category_places}.entry, array()) AS {list_col}")
    return look_up(addresses, per_point, _POINT_COLUMNS).selectExpr(
        *addresses.columns, *total_exprs, *list_exprs
    )
