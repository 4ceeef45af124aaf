"""District shop totals, densities and scores from the highest-priority shop census available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.districts import COMMUNE_CODE_BASE, district_label
from arpent.functions.json_values import (
    integer_at,
    is_object,
    list_at,
    number_at,
    parse_document,
    text_at,
)

# Census sources, highest priority first.
_SOURCE_PRIORITY = ("open_data", "cache_local", "snapshot_local")

# The 23 shop count fields in the census, grouped by family.
SHOP_FAMILIES = {
    "grandes_surfaces": ("hypermarche", "supermarche", "grande_surface_de_bricolage"),
    "commerces_alimentaires": (
        "superette",
        "epicerie",
        "boulangerie",
        "boucherie_charcuterie",
        "produits_surgeles",
        "poissonnerie",
    ),
    "commerces_specialises": (
        "librairie_papeterie_journaux",
        "magasin_de_vetements",
        "magasin_d_equipements_du_foyer",
        "magasin_de_chaussures",
        "magasin_d_electromenager_et_de_mat_audio_video",
        "magasin_de_meubles",
        "magasin_d_articles_de_sports_et_de_loisirs",
        "magasin_de_revetements_murs_et_sols",
        "droguerie_quincaillerie_bricolage",
        "parfumerie",
        "horlogerie_bijouterie",
        "fleuriste",
        "magasin_d_optique",
        "station_service",
    ),
}
# Shop types whose counts are reported individually.
EVERYDAY_SHOPS = (
    "hypermarche",
    "supermarche",
    "superette",
    "epicerie",
    "boulangerie",
    "boucherie_charcuterie",
    "poissonnerie",
    "fleuriste",
    "magasin_d_optique",
    "station_service",
)
_DENSITIES = {
    "densite_total": "total_commerces",
    "densite_grandes_surfaces": "grandes_surfaces",
    "densite_alimentaires": "commerces_alimentaires",
    "densite_specialises": "commerces_specialises",
}
# Maps each score to its (density column to rank by, percentage weight in the overall score).
_SCORES = {
    "score_proximite": ("densite_alimentaires", 45),
    "score_diversite": ("densite_specialises", 35),
    "score_grandes_surfaces": ("densite_grandes_surfaces", 20),
}


def extract_census_records(files: DataFrame) -> DataFrame:
    """Extract records from the highest-priority source whose latest census is non-empty.

    The selected source is returned in ``source_donnees``.
    """
    document = F.col("document")
    entries = F.coalesce(
        *(list_at(document, path) for path in ("$.data.results", "$.results", "$"))
    )
    return (
        files.where(
            (F.col("dataset") == "shop_census")
            & F.col("origin").isin(*_SOURCE_PRIORITY)
        )
        .groupBy("origin")
        .agg(
            parse_document(F.expr("max_by(body, struct(fetched_at, file_id))")).alias(
                "document"
            )
        )
        .select("origin", F.filter(entries, is_object).alias("records"))
        .where("array_size(records) > 0")
        .orderBy(F.array_position(F.lit(list(_SOURCE_PRIORITY)), F.col("origin")))
        .limit(1)
        .selectExpr("origin AS source_donnees", "explode(records) AS record")
    )


def _total(*fields: str) -> Column:
    terms = (
        f"coalesce(try_variant_get(record, '$.{name}', 'bigint'), 0)" for name in fields
    )
    return F.expr(" + ".join(terms))


def _extract_district_records(files: DataFrame) -> DataFrame:
    """Add the district number and name to census records, dropping those with no district."""
    district = integer_at("record", "$.departement_commune") - COMMUNE_CODE_BASE
    label_path = "$.libelle_de_commune"
    name = F.when(list_at("record", label_path).isNull(), text_at("record", label_path))
    default_name = F.concat(
        district_label(F.col("arrondissement")), F.lit(" Arrondissement")
    )
    name = F.coalesce(name, text_at("record", f"{label_path}[0]"), default_name)
    with_district = extract_census_records(files).withColumn("arrondissement", district)
    return with_district.where("arrondissement IS NOT NULL").withColumn(
        "nom_arrondissement", name
    )


def compute_shop_counts(files: DataFrame) -> DataFrame:
    """Return each census record's district and ``EVERYDAY_SHOPS`` counts, defaulting to 0."""
    counts = (_total(shop_type).alias(shop_type) for shop_type in EVERYDAY_SHOPS)
    district_cols = ("arrondissement", "nom_arrondissement", "source_donnees")
    return _extract_district_records(files).select(*district_cols, *counts)


def compute_shop_indicators(files: DataFrame) -> DataFrame:
    """Compute each district record's shop counts by family and densities per 10,000 inhabitants."""
    column_exprs = {
        "population_2010": _total("population_2010"),
        **{family: _total(*fields) for family, fields in SHOP_FAMILIES.items()},
        **{
            axis: number_at("record", f"$.geo_point_2d.{axis}")
            for axis in ("lat", "lon")
        },
    }
    with_counts = _extract_district_records(files).withColumns(column_exprs)
    with_counts = with_counts.withColumn(
        "total_commerces", F.expr(" + ".join(SHOP_FAMILIES))
    )
    densities = (
        f"bround(try_divide(10000 * {count_col}, population_2010), 1) AS {density_col}"
        for density_col, count_col in _DENSITIES.items()
    )
    return with_counts.selectExpr(
        "arrondissement",
        "nom_arrondissement",
        "source_donnees",
        "population_2010",
        "total_commerces",
        *SHOP_FAMILIES,
        *densities,
        "lat",
        "lon",
    )


def _score_in_tenths(density_col: str) -> str:
    """Build SQL that linearly scales a density's average rank from 40 (lowest) to 100 (highest)."""
    window = f"PARTITION BY source_donnees ORDER BY coalesce({density_col}, 0)"
    # Ties span the ranks from rank() to the running count, so this is 2 * (average rank - 1).
    doubled_rank_offset = f"(rank() OVER ({window}) + count(*) OVER ({window}) - 2)"
    rank_range = "(count(*) OVER (PARTITION BY source_donnees) - 1)"
    return f"if({rank_range} = 0, 100, 40 + (60 * {doubled_rank_offset} + {rank_range}) DIV (2 * {rank_range}))"


def compute_shop_scores(indicators: DataFrame) -> DataFrame:
    """Compute scores from 4 to 10 and a weighted overall score for each row of a single census.

    Scores are computed in integer tenths so that half-up rounding is exact.
    """
    scores_in_tenths = indicators.selectExpr(
        "arrondissement",
        "source_donnees",
        *(
            f"{_score_in_tenths(density_col)} AS {score}"
            for score, (density_col, _) in _SCORES.items()
        ),
    )
    weighted_sum = " + ".join(
        f"{weight} * {score}" for score, (_, weight) in _SCORES.items()
    )
    return scores_in_tenths.selectExpr(
        "arrondissement",
        "source_donnees",
        *(f"{score} / 10 AS {score}" for score in _SCORES),
        f"(({weighted_sum} + 50) DIV 100) / 10 AS score_arrondissement",
    )
