"""Market statistics jobs. The ``where`` option replaces a job's default filter."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from arpent.plans.market import asking, comparison, district_views, sold
from arpent.plans.market.filters import ListingsFilter, SalesFilter
from arpent.plans.neighbourhood import shops
from arpent.sources.formats import CSV
from arpent.sources.inputs import read_table
from arpent.sources.store import open_store
from arpent.sources.tables import cast_decimals_to_double
from arpent.sources.workspace import materialize

SALES_EXPORT = "sales_export"
WIDEST_GAPS_REPORT = "widest_gaps.json"

# Sales year used as the baseline for current asking prices.
COMPARISON_YEAR = 2025

ALL_SALES = SalesFilter()
CENTRAL_SALES = SalesFilter(
    min_latitude=48.83, max_latitude=48.88, min_longitude=2.29, max_longitude=2.38
)
RECENT_CENTRAL_SALES = replace(CENTRAL_SALES, min_year=2022, max_year=2025)
MID_MARKET_SALES = SalesFilter(
    min_year=2023, max_year=2025, min_price=200_000, max_price=1_500_000, min_area=20
)
FAMILY_FLAT_SALES = SalesFilter(year=COMPARISON_YEAR, rooms=4)

ALL_LISTINGS = ListingsFilter()
LARGEST_DISTRICT_LISTINGS = ListingsFilter(district=15)
LARGEST_SITE_LISTINGS = ListingsFilter(source="site_c", min_area=20, max_area=120)
TWO_ROOM_LISTINGS = ListingsFilter(source="site_b", rooms=2, min_area=25, max_area=60)


def _read_sales(spark: SparkSession, data_dir: str, where: SalesFilter) -> DataFrame:
    return where.apply(read_table(spark, data_dir, "flat_sales"))


def _listings(spark: SparkSession, data_dir: str, where: ListingsFilter) -> DataFrame:
    return where.apply(read_table(spark, data_dir, "published_listings"))


def _read_sales_and_listings(
    spark: SparkSession, data_dir: str, year: int, where: ListingsFilter = ALL_LISTINGS
) -> tuple[DataFrame, DataFrame]:
    return _read_sales(spark, data_dir, where.comparable_sales(year)), _listings(
        spark, data_dir, where
    )


def sales_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges and distinct values for the sales filter form."""
    return sold.filter_options(_read_sales(spark, data_dir, ALL_SALES))


def sales_summary(
    spark: SparkSession, data_dir: str, *, where: SalesFilter = RECENT_CENTRAL_SALES
) -> DataFrame:
    """Summarize the matching sales in one row. Defaults to recent city-centre sales."""
    return sold.headline_figures(_read_sales(spark, data_dir, where))


def sales_by_district(
    spark: SparkSession, data_dir: str, *, where: SalesFilter = ALL_SALES
) -> DataFrame:
    """Summarize the matching sales by district."""
    return sold.headline_figures(
        _read_sales(spark, data_dir, where), ["arrondissement"]
    )


def sales_median_approx(
    spark: SparkSession, data_dir: str, *, where: SalesFilter = ALL_SALES
) -> DataFrame:
    """Compute approximate median prices per district and citywide in a single pass."""
    return sold.compute_approx_medians(_read_sales(spark, data_dir, where))


def sales_monthly_median(
    spark: SparkSession, data_dir: str, *, where: SalesFilter = ALL_SALES
) -> DataFrame:
    """Return the monthly time series of the median sold price per m²."""
    return sold.compute_monthly_median(_read_sales(spark, data_dir, where))


def sales_price_histogram(
    spark: SparkSession, data_dir: str, *, where: SalesFilter = ALL_SALES
) -> DataFrame:
    """Return a histogram of sold prices per m²."""
    return sold.price_histogram(_read_sales(spark, data_dir, where))


def sales_map_points(
    spark: SparkSession,
    data_dir: str,
    *,
    where: SalesFilter = CENTRAL_SALES,
    limit: int = 800,
) -> DataFrame:
    """Return the latest matching sales as map points. Defaults to city-centre sales."""
    return sold.get_map_points(_read_sales(spark, data_dir, where), limit)


def sales_export_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    where: SalesFilter = MID_MARKET_SALES,
) -> DataFrame:
    """Export all matching sales to CSV, newest first. Defaults to recent mid-market sales."""
    store = open_store(spark, store_dir)
    with store.transaction() as txn:
        txn.replace(
            SALES_EXPORT, sold.get_export_rows(_read_sales(spark, data_dir, where)), CSV
        )
    return cast_decimals_to_double(store.read(SALES_EXPORT))


def listings_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area range and distinct values for the listings filter form."""
    return asking.get_filter_options(_listings(spark, data_dir, ALL_LISTINGS))


def listings_page(
    spark: SparkSession,
    data_dir: str,
    *,
    where: ListingsFilter = LARGEST_SITE_LISTINGS,
    size: int = 30,
    offset: int = 30,
) -> DataFrame:
    """Return one page of the matching listings, formatted for display."""
    return asking.paginate(_listings(spark, data_dir, where), size, offset)


def listings_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    where: ListingsFilter = LARGEST_DISTRICT_LISTINGS,
) -> DataFrame:
    """Summarize the matching listings in one row. Defaults to the 15th district."""
    return asking.compute_summary_stats(_listings(spark, data_dir, where))


def listings_by_district(
    spark: SparkSession, data_dir: str, *, where: ListingsFilter = ALL_LISTINGS
) -> DataFrame:
    """Summarize the matching listings by district."""
    return asking.summarize_by_district(_listings(spark, data_dir, where))


def listings_by_source(
    spark: SparkSession, data_dir: str, *, where: ListingsFilter = ALL_LISTINGS
) -> DataFrame:
    """Summarize the matching listings by source, ranked by descending count."""
    return asking.summarize_by_source(_listings(spark, data_dir, where))


def listings_price_histogram(
    spark: SparkSession, data_dir: str, *, where: ListingsFilter = ALL_LISTINGS
) -> DataFrame:
    """Return a histogram of asking prices."""
    return asking.compute_price_histogram(_listings(spark, data_dir, where))


def asking_vs_sold_district_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    year: int = COMPARISON_YEAR,
    top: int = 5,
) -> DataFrame:
    """Rank districts by the asking vs. sold price gap and write the ``top`` rows as JSON."""
    gaps = materialize(
        comparison.rank_district_gaps(*_read_sales_and_listings(spark, data_dir, year))
    )
    top_gaps = gaps.orderBy("position").take(top)
    with open_store(spark, store_dir).transaction() as txn:
        txn.write_json(WIDEST_GAPS_REPORT, [row.asDict() for row in top_gaps])
    return gaps


def asking_vs_sold_area_bracket(
    spark: SparkSession, data_dir: str, *, year: int = COMPARISON_YEAR
) -> DataFrame:
    """Compare asking and sold prices by area bracket."""
    return comparison.compare_by_area_bracket(
        *_read_sales_and_listings(spark, data_dir, year)
    )


def asking_vs_sold_rooms(
    spark: SparkSession, data_dir: str, *, year: int = COMPARISON_YEAR
) -> DataFrame:
    """Compare asking and sold prices by room count (1 to 5+)."""
    return comparison.compare_by_room_class(
        *_read_sales_and_listings(spark, data_dir, year)
    )


def asking_vs_sold_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    where: ListingsFilter = TWO_ROOM_LISTINGS,
    year: int = COMPARISON_YEAR,
) -> DataFrame:
    """Compare median prices of the matching listings and comparable sales by district."""
    return comparison.compare_district_medians(
        *_read_sales_and_listings(spark, data_dir, year, where)
    )


def district_price_map(
    spark: SparkSession, data_dir: str, *, where: SalesFilter = FAMILY_FLAT_SALES
) -> DataFrame:
    """Return district geometries with the metrics and labels for a choropleth price map."""
    shapes = district_views.district_shapes(
        read_table(spark, data_dir, "open_data_files")
    )
    return district_views.build_price_map(shapes, _read_sales(spark, data_dir, where))


def district_market_overview(
    spark: SparkSession, data_dir: str, *, year: int = COMPARISON_YEAR
) -> DataFrame:
    """Return one row per district summarizing sales, listings, shops and price predictions."""
    indicators = shops.compute_shop_indicators(
        read_table(spark, data_dir, "open_data_files")
    )
    return district_views.build_market_overview(
        *_read_sales_and_listings(spark, data_dir, year),
        shops.compute_shop_scores(indicators),
        read_table(spark, data_dir, "prediction_history"),
    )
