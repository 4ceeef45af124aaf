"""Comparison of asking and sold prices, aggregated per dataset and then aligned by key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.districts import district_last_two, district_within
from arpent.operators.combine import union_by_name
from arpent.operators.quantiles import median, summarize

# Bucket labels mapped to their exclusive lower bounds, in ascending order.
AREA_BRACKETS = {
    "0-20 m²": 0,
    "20-40 m²": 20,
    "40-60 m²": 40,
    "60-100 m²": 60,
    "100 m² et +": 100,
}
ROOM_CLASSES = {
    "1 pièce": 0,
    "2 pièces": 1,
    "3 pièces": 2,
    "4 pièces": 3,
    "5 pièces et +": 4,
}

GAP_PERCENT = "100 * try_divide(prix_m2_annonces - prix_m2_ventes, prix_m2_ventes)"
_ON_BOTH_SIDES = "nombre_ventes IS NOT NULL AND nombre_annonces IS NOT NULL"


def compare_prices(
    sales: DataFrame, listings: DataFrame, key: str, with_medians: bool = False
) -> DataFrame:
    """Return the count (``nombre``) and mean price per m² (``prix_m2``) per non-null key.

    Each metric, including ``median`` if requested, is pivoted into ``<metric>_ventes`` and
    ``<metric>_annonces``. Keys found in only one dataset get nulls for the other.
    """
    datasets = {"ventes": sales, "annonces": listings}
    prices = union_by_name(
        df.selectExpr(key, f"{suffix == 'ventes'} AS is_sale", "prix_m2 AS price")
        for suffix, df in datasets.items()
    )
    stats = summarize(
        prices,
        [key, "is_sale"],
        F.expr("count(*) AS nombre"),
        F.expr("avg(CAST(price AS double)) AS prix_m2"),
        **({"median": median("price")} if with_medians else {}),
    )
    pivot_exprs = (
        F.expr(
            f"max(if(is_sale = {suffix == 'ventes'}, {metric}, NULL)) AS {metric}_{suffix}"
        )
        for metric in stats.columns[2:]
        for suffix in datasets
    )
    return stats.groupBy(key).agg(*pivot_exprs).where(F.isnotnull(key))


def rank_district_gaps(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Rank districts in both datasets by the percentage gap of mean asking over sold price."""
    with_district = listings.withColumn(
        "arrondissement", district_within("localisation")
    )
    comparison = compare_prices(
        sales, with_district, "arrondissement", with_medians=True
    )
    gaps = comparison.where(_ON_BOTH_SIDES).selectExpr(
        "*",
        "prix_m2_annonces - prix_m2_ventes AS ecart_euros",
        f"{GAP_PERCENT} AS ecart_pourcentage",
    )
    rank_window = Window.orderBy(
        F.desc_nulls_last("ecart_pourcentage"), "arrondissement"
    )
    return gaps.withColumn("position", F.row_number().over(rank_window))


def compare_district_medians(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the median asking and sold price per m² for each district in either dataset."""
    with_district = listings.withColumn(
        "arrondissement", district_last_two("localisation")
    )
    return compare_prices(
        sales, with_district, "arrondissement", with_medians=True
    ).selectExpr(
        "arrondissement",
        "median_annonces AS prix_m2_annonces",
        "median_ventes AS prix_m2_ventes",
    )


def _bucket_index(column: str, buckets: Mapping[str, int]) -> Column:
    """Return the 1-based bucket index: the number of lower bounds exceeded, or null if none."""
    index_sql = " + ".join(
        f"CAST({column} > {bound} AS int)" for bound in buckets.values()
    )
    return F.expr(f"nullif({index_sql}, 0)")


def _compare_by_bucket(
    datasets: tuple[DataFrame, DataFrame],
    columns: tuple[str, str],
    buckets: Mapping[str, int],
    label_col: str,
) -> DataFrame:
    sales, listings = (
        df.withColumn("position", _bucket_index(column, buckets))
        for df, column in zip(datasets, columns, strict=True)
    )
    comparison = compare_prices(sales, listings, "position").where(_ON_BOTH_SIDES)
    return comparison.select(
        F.element_at(F.lit(list(buckets)), F.col("position")).alias(label_col), "*"
    )


def compare_by_area_bracket(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare mean prices per m² for each area bracket present in both datasets."""
    columns = ("surface_reelle_bati", "surface")
    return _compare_by_bucket(
        (sales, listings), columns, AREA_BRACKETS, "tranche_surface"
    )


def compare_by_room_class(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare mean prices per m² for each room-count bucket present in both datasets."""
    columns = ("nombre_pieces_principales", "nb_pieces")
    return _compare_by_bucket(
        (sales, listings), columns, ROOM_CLASSES, "categorie_pieces"
    )
