"""Per-district views that join several tables: the price map and the market overview."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions import display
from arpent.functions.districts import (
    DISTRICTS,
    district_label,
    district_strict,
    is_district,
)
from arpent.functions.json_values import parse_object, unwrap_parsed_object
from arpent.operators.combine import full_outer_join_all
from arpent.operators.quantiles import median, summarize
from arpent.plans.market.comparison import GAP_PERCENT, compare_prices
from arpent.sources.tables import create_small_df


def district_shapes(files: DataFrame) -> DataFrame:
    """Extract geometries from the latest GeoJSON document, skipping features with no district."""
    documents = files.where("dataset = 'district_shapes'")
    latest_doc = documents.orderBy(F.desc("fetched_at"), F.desc("file_id")).limit(1)
    # Parse the geometry as a string to preserve its original JSON.
    feature = F.from_json("entry", "properties struct<c_ar int>, geometry string")
    features = unwrap_parsed_object(F.col("parsed"))["features"]
    shapes = (
        latest_doc.select(
            parse_object(F.col("body"), "features array<string>").alias("parsed")
        )
        .select(F.posexplode(features).alias("index", "entry"))
        .withColumn("feature", feature)
        .selectExpr(
            "index + 1 AS position",
            "feature.properties.c_ar AS arrondissement",
            "feature.geometry",
        )
    )
    return shapes.where("arrondissement IS NOT NULL")


def build_price_map(shapes: DataFrame, sales: DataFrame) -> DataFrame:
    """Enrich each district shape with its label, sales count and median price per m²."""
    count = F.expr("count(*) AS sales")
    stats = summarize(
        sales, ["arrondissement"], count, prix_m2_median=median("prix_m2")
    )
    price_label = F.when(F.isnull("sales"), "Aucune vente").otherwise(
        display.format_euros("prix_m2_median")
    )
    return shapes.join(stats, "arrondissement", "left").select(
        "position",
        "arrondissement",
        district_label(F.col("arrondissement")).alias("label"),
        "prix_m2_median",
        price_label.alias("prix_m2_median_fmt"),
        display.format_integer(F.expr("coalesce(sales, 0)")).alias("nombre_ventes_fmt"),
        "geometry",
    )


def build_market_overview(
    sales: DataFrame,
    listings: DataFrame,
    shop_scores: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Return sold and asking medians, shop score and prediction count for all 20 districts."""
    with_district = listings.withColumn(
        "arrondissement", district_strict("localisation")
    )
    prices = compare_prices(
        sales, with_district, "arrondissement", with_medians=True
    ).selectExpr(
        "arrondissement",
        "nombre_ventes",
        "median_ventes AS prix_m2_ventes",
        "nombre_annonces",
        "median_annonces AS prix_m2_annonces",
    )
    overview = full_outer_join_all(
        ["arrondissement"],
        create_small_df(sales.sparkSession, zip(DISTRICTS), "arrondissement int"),
        prices.withColumn("ecart_pourcentage", F.expr(GAP_PERCENT)),
        shop_scores.groupBy("arrondissement").agg(
            F.expr("max(score_arrondissement) AS score_commerces")
        ),
        predictions.groupBy("arrondissement").agg(
            F.expr("count(*) AS nombre_predictions")
        ),
    )
    count_cols = ["nombre_ventes", "nombre_annonces", "nombre_predictions"]
    return overview.where(is_district(F.col("arrondissement"))).fillna(0, count_cols)
