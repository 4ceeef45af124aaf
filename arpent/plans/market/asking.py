"""Statistics on published listings. All functions expect listings that are already filtered."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.errors import InvalidOptionError
from arpent.functions import display
from arpent.functions.districts import district_last_two, district_strict
from arpent.operators.histogram import bin_counts
from arpent.operators.quantiles import median, summarize
from arpent.operators.ranking import paginate_by_time
from arpent.sources.tables import cast_decimals_to_double

MAX_PAGE_SIZE = 100

_BAND_EUROS, _BANDS = 250_000, 13
_TOP_BAND_LABEL = "3 M€ et plus"


def get_filter_options(listings: DataFrame) -> DataFrame:
    """Return one row with the area range and distinct values available to listing filters."""
    options = listings.withColumn(
        "district", district_strict("localisation")
    ).selectExpr(
        "min(surface) AS surface_min",
        "max(surface) AS surface_max",
        "sort_array(collect_set(district)) AS arrondissements",
        "sort_array(collect_set(nb_pieces)) AS pieces",
        "sort_array(collect_set(source)) AS sources",
    )
    return cast_decimals_to_double(options)


def paginate(listings: DataFrame, size: int, offset: int) -> DataFrame:
    """Return one page of listings with formatted columns and the total row and page counts."""
    if not 1 <= size <= MAX_PAGE_SIZE or offset < 0:
        raise InvalidOptionError(
            f"A page has 1 to {MAX_PAGE_SIZE} rows and no negative offset"
        )
    tiebreakers = [F.asc_nulls_last("prix_m2"), F.desc("id")]
    total_count = listings.selectExpr("count(*)").scalar()
    page = paginate_by_time(
        listings, "date_scraping", tiebreakers, size, offset=offset
    ).select(
        F.expr("CAST(position AS bigint) AS position"),
        "id",
        "source",
        "type",
        "prix",
        "surface",
        "nb_pieces",
        "localisation",
        district_last_two("localisation").alias("arrondissement"),
        "prix_m2",
        display.format_euros("prix").alias("prix_fmt"),
        display.format_one_decimal("surface", " m²").alias("surface_fmt"),
        display.format_date("date_scraping").alias("date_fmt"),
        total_count.alias("nombre_total"),
    )
    page_count = F.expr(f"(nombre_total + {size - 1}) DIV {size}")
    return cast_decimals_to_double(page).withColumn("nombre_pages", page_count)


def compute_summary_stats(listings: DataFrame) -> DataFrame:
    """Return one row: count, exact median price and price per m², and latest scrape date."""
    return summarize(
        listings,
        [],
        F.expr("count(*) AS nombre_annonces"),
        F.expr("CAST(to_date(max(date_scraping)) AS string) AS date_mise_a_jour"),
        prix_median=median("prix"),
        prix_m2_median=median("prix_m2"),
    ).select("nombre_annonces", "prix_median", "prix_m2_median", "date_mise_a_jour")


def _compute_count_and_median(listings: DataFrame, group_key: str) -> DataFrame:
    count = F.expr("count(*) AS nombre_annonces")
    return summarize(listings, [group_key], count, prix_m2_median=median("prix_m2"))


def summarize_by_district(listings: DataFrame) -> DataFrame:
    """Return the listing count and median price per m² by district.

    The district is the last two digits of the location, or null if it has none.
    """
    with_district = listings.withColumn(
        "arrondissement", district_last_two("localisation")
    )
    return _compute_count_and_median(with_district, "arrondissement")


def summarize_by_source(listings: DataFrame) -> DataFrame:
    """Return the listing count and median price per m² by source, ranked by count."""
    position = F.row_number().over(Window.orderBy(F.desc("nombre_annonces"), "source"))
    return _compute_count_and_median(listings, "source").select(
        "source", position.alias("position"), "nombre_annonces", "prix_m2_median"
    )


def compute_price_histogram(listings: DataFrame) -> DataFrame:
    """Count listings per 250,000-euro price bin. Empty input returns no rows."""
    width_keur = _BAND_EUROS // 1000
    label_sql = (
        f"concat(band * {width_keur}, ' k€ – ', (band + 1) * {width_keur}, ' k€')"
    )
    bins = bin_counts(listings, "prix", _BAND_EUROS, _BANDS, open_top=True)
    return bins.where("input_rows > 0").selectExpr(
        "band + 1 AS position",
        f"if(band = {_BANDS - 1}, '{_TOP_BAND_LABEL}', {label_sql}) AS label",
        "rows AS nombre_annonces",
    )
