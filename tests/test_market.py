"""Tests for market statistics: filters, pagination, exports and approximate medians."""

from dataclasses import fields

import pytest

from arpent.errors import InvalidOptionError
from arpent.plans.market import asking, jobs, sold
from arpent.plans.market.filters import ListingsFilter, SalesFilter
from arpent.sources.inputs import read_table
from tests.awkward import TABLES, TRICKY_TEXT
from tests.support import (
    NO_BROADCAST_SETTINGS,
    read_csv_records,
    get_test_data_dir,
    deliver,
    get_executed_plan,
    make_df,
    collect_rows,
    run_sql,
)

SALE_CONDITIONS = {
    "district": (15, "arrondissement = 15"),
    "postal_code": ("75011", "code_postal = '75011'"),
    "year": (2023, "annee_vente = 2023"),
    "month": (2, "mois_vente = 2"),
    "rooms": (0, "nombre_pieces_principales = 0"),
    "min_year": (2024, "annee_vente >= 2024"),
    "max_year": (2022, "annee_vente <= 2022"),
    "min_price": (400_000, "valeur_fonciere >= 400000"),
    "max_price": (300_000.5, "valeur_fonciere <= 300000.5"),
    "min_price_m2": (12_000, "prix_m2 >= 12000"),
    "max_price_m2": (9_000, "prix_m2 <= 9000"),
    "min_area": (60, "surface_reelle_bati >= 60"),
    "max_area": (30, "surface_reelle_bati <= 30"),
    "min_latitude": (48.87, "latitude >= 48.87"),
    "max_latitude": (48.84, "latitude <= 48.84"),
    "min_longitude": (2.37, "longitude >= 2.37"),
    "max_longitude": (2.3, "longitude <= 2.3"),
}
LISTING_CONDITIONS = {
    "district": (5, "localisation = '75005'"),
    "rooms": (3, "nb_pieces = 3"),
    "source": ("site_e", "source = 'site_e'"),
    "min_area": (60.5, "surface >= 60.5"),
    "max_area": (30, "surface <= 30"),
}


@pytest.mark.parametrize(
    ("kind", "table", "conditions"),
    [
        (SalesFilter, "flat_sales", SALE_CONDITIONS),
        (ListingsFilter, "published_listings", LISTING_CONDITIONS),
    ],
)
def test_each_filter_field_matches_sql_predicate(spark, kind, table, conditions):
    input_dir = get_test_data_dir("sf0.01")
    assert list(conditions) == [field.name for field in fields(kind)]
    for name, (value, condition) in conditions.items():
        actual_df = (
            kind(**{name: value})
            .apply(read_table(spark, input_dir, table))
            .select("id")
        )
        expected = run_sql(f"SELECT id FROM {table} WHERE {condition}", input_dir)
        assert expected.num_rows and sorted(collect_rows(actual_df)) == sorted(
            collect_rows(expected)
        ), name


def test_viewport_filter_is_pushed_down_to_scan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(jobs.sales_map_points(spark, get_test_data_dir("sf0.001")))
    assert (
        "GreaterThanOrEqual(latitude,48.830000)" in plan.partition("PushedFilters")[2]
    )
    assert "TakeOrderedAndProject" in plan


def test_pagination_order_is_consistent_across_offsets(spark):
    input_dir = get_test_data_dir("sf0.01")
    query = "SELECT id FROM published_listings ORDER BY date_scraping DESC, prix_m2, id DESC"
    expected = [
        (position, row_id)
        for position, (row_id,) in enumerate(
            collect_rows(run_sql(query, input_dir)), start=1
        )
    ]
    for offset in (len(expected) // 2, len(expected) - 30, len(expected)):
        page_df = asking.paginate(
            read_table(spark, input_dir, "published_listings"), 100, offset
        )
        assert (
            sorted(collect_rows(page_df, "position", "id"))
            == expected[offset : offset + 100]
        )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (jobs.listings_page, {"size": 0}),
        (jobs.listings_page, {"size": 101}),
        (jobs.listings_page, {"offset": -1}),
        (jobs.sales_map_points, {"limit": 0}),
        (jobs.sales_map_points, {"limit": 200_001}),
    ],
)
def test_rejects_out_of_range_options(spark, job, options):
    with pytest.raises(InvalidOptionError):
        job(spark, get_test_data_dir("sf0.001"), **options)


def test_unfiltered_export_contains_all_sales_sorted_across_part_files(
    spark, configure, data_dir, store_dir, published
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    deliver(data_dir, "flat_sales", TABLES["flat_sales"])
    jobs.sales_export_csv(spark, data_dir, store_dir=store_dir, where=SalesFilter())
    exported = read_csv_records(published().folders(jobs.SALES_EXPORT)[0])
    expected = [
        (str(sale["date_mutation"]), sale["id_mutation"])
        for sale in TABLES["flat_sales"]
    ]
    actual = [(sale["date_mutation"], sale["id_mutation"]) for sale in exported]
    assert actual == sorted(expected, reverse=True)
    assert TRICKY_TEXT in {sale["adresse_nom_voie"] for sale in exported}


def test_reports_top_five_price_gaps(spark, store_dir, published):
    gaps_df = jobs.asking_vs_sold_district_gaps(
        spark, get_test_data_dir("sf0.001"), store_dir=store_dir
    )
    top_gaps = sorted(
        (gap for (gap,) in collect_rows(gaps_df, "ecart_pourcentage")), reverse=True
    )[:5]
    report = published().read_json(jobs.WIDEST_GAPS_REPORT)
    assert [district["ecart_pourcentage"] for district in report] == top_gaps


def test_approx_medians_are_within_rank_error_tolerance(spark):
    sales_df = read_table(spark, get_test_data_dir("sf0.1"), "flat_sales")
    prices_df = sales_df.selectExpr(
        "arrondissement", "double(prix_m2)", "double(valeur_fonciere)"
    )
    prices_df = prices_df.toArrow().to_pandas().set_index("arrondissement")
    estimates = collect_rows(sold.compute_approx_medians(sales_df))
    assert len(estimates) == prices_df.index.nunique() + 1
    for district, count, *medians in estimates:
        group_df = prices_df if district is None else prices_df.loc[[district]]
        assert count == len(group_df)
        assert max(*(group_df < medians).mean(), *(group_df > medians).mean()) <= 0.505
    empty_df = make_df(spark, "flat_sales", [])
    assert collect_rows(sold.compute_approx_medians(empty_df)) == [
        (None, 0, None, None)
    ]


def test_map_points_push_down_date_filter_on_large_input(spark, configure):
    configure({**NO_BROADCAST_SETTINGS, "spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(jobs.sales_map_points(spark, get_test_data_dir("sf0.01")))
    assert "GreaterThanOrEqual(date_mutation," in plan.partition("PushedFilters")[2]
