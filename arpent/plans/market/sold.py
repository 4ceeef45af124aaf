"""Statistics on stored sales. All functions expect sales that are already filtered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.errors import InvalidOptionError
from arpent.operators.combine import union_by_name
from arpent.operators.histogram import bin_counts
from arpent.operators.quantiles import median, summarize
from arpent.operators.ranking import paginate_by_time
from arpent.sources.tables import cast_decimals_to_double

MAX_MAP_POINTS = 200_000
_BAND_EUROS, _BANDS = 1_000, 16
# A KLL quantile sketch of this size has a rank error of at most about 0.05%.
_SKETCH_SIZE = 8192


def filter_options(sales: DataFrame) -> DataFrame:
    """Return one row with the ranges and distinct values available to sales filters."""
    range_cols = {
        "annee": "annee_vente",
        "prix": "valeur_fonciere",
        "prix_m2": "prix_m2",
        "surface": "surface_reelle_bati",
    }
    min_max_exprs = (
        f"{agg_func}({column}) AS {name}_{agg_func}"
        for name, column in range_cols.items()
        for agg_func in ("min", "max")
    )
    options = sales.selectExpr(
        *min_max_exprs,
        "sort_array(collect_set(arrondissement)) AS arrondissements",
        "sort_array(collect_set(nombre_pieces_principales)) AS pieces",
    )
    return cast_decimals_to_double(options)


def headline_figures(sales: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return count, exact median price per m², mean price and mean area, by group or overall."""
    stats = summarize(
        sales,
        group_keys,
        F.expr("count(*) AS nombre_ventes"),
        F.expr("avg(CAST(valeur_fonciere AS double)) AS prix_moyen_vente"),
        F.expr("avg(CAST(surface_reelle_bati AS double)) AS surface_moyenne"),
        prix_m2_median=median("prix_m2"),
    )
    return stats.select(
        *group_keys,
        "nombre_ventes",
        "prix_m2_median",
        "prix_moyen_vente",
        "surface_moyenne",
    )


def compute_approx_medians(sales: DataFrame) -> DataFrame:
    """Approximate median prices in a single pass using KLL sketches.

    Returns one row per district, plus a citywide row with a null district.
    """
    columns = {"prix_m2_median": "prix_m2", "prix_median": "valeur_fonciere"}
    sketch_exprs = (
        F.expr(
            f"kll_sketch_agg_double(CAST({column} AS double), {_SKETCH_SIZE}) AS {name}"
        )
        for name, column in columns.items()
    )
    per_district = sales.groupBy("arrondissement").agg(
        F.expr("count(*) AS nombre_ventes"), *sketch_exprs
    )
    citywide = per_district.selectExpr(
        "coalesce(sum(nombre_ventes), 0) AS nombre_ventes",
        *(
            f"kll_merge_agg_double({name}, {_SKETCH_SIZE}) AS {name}"
            for name in columns
        ),
    )
    median_exprs = (
        f"if(nombre_ventes > 0, kll_sketch_get_quantile_double({name}, 0.5D), NULL) AS {name}"
        for name in columns
    )
    return union_by_name([per_district, citywide]).selectExpr(
        "arrondissement", "nombre_ventes", *median_exprs
    )


def compute_monthly_median(sales: DataFrame) -> DataFrame:
    """Return the median price per m² for each month with sales, rounded to whole euros."""
    with_month = sales.selectExpr("trunc(date_mutation, 'month') AS mois", "prix_m2")
    return summarize(with_month, ["mois"], median=median("prix_m2")).selectExpr(
        "CAST(mois AS string) AS mois", "bround(median) AS prix_m2_median"
    )


def price_histogram(sales: DataFrame) -> DataFrame:
    """Count sales in 1,000-euro bins of price per m², for prices below 16,000."""
    bins = bin_counts(sales, "prix_m2", _BAND_EUROS, _BANDS).selectExpr(
        f"band * {_BAND_EUROS} AS borne_min",
        f"(band + 1) * {_BAND_EUROS} AS borne_max",
        "rows",
    )
    label_sql = "concat(borne_min, ' € – ', borne_max, ' €') AS label"
    return bins.selectExpr("borne_min", "borne_max", label_sql, "rows AS nb_ventes")


def get_map_points(sales: DataFrame, limit: int) -> DataFrame:
    """Return the latest sales that have coordinates, selecting only the columns the map needs."""
    if not 1 <= limit <= MAX_MAP_POINTS:
        raise InvalidOptionError(f"The limit must be between 1 and {MAX_MAP_POINTS}")
    geocoded = sales.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    tiebreakers = [F.desc("id_mutation"), F.desc("id")]
    points = paginate_by_time(geocoded, "date_mutation", tiebreakers, limit).selectExpr(
        "position",
        "CAST(date_mutation AS string) AS date_mutation",
        "arrondissement",
        "valeur_fonciere",
        "prix_m2",
        "surface_reelle_bati",
        "nombre_pieces_principales",
        "longitude",
        "latitude",
    )
    return cast_decimals_to_double(points)


def get_export_rows(sales: DataFrame) -> DataFrame:
    """Sort sales newest first and drop the internal id.

    Output part files preserve this order when read in filename order.
    """
    sort_keys = [F.desc("date_mutation"), F.desc("id_mutation")]
    # Sorting by id as well avoids skew: a deed with many rows can be split across tasks.
    return sales.orderBy(*sort_keys, "id").drop("id")
