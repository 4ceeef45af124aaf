"""Tests for data quality job side effects and accuracy that the SQL comparisons do not cover."""

from arpent.operators.profiling import text_profile, estimate_cardinality
from arpent.plans.quality import jobs
from arpent.sources.tables import create_small_df
from tests.awkward import add_sequential_ids, published_advert
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    deliver,
    make_df,
    collect_rows,
    run_sql,
)


def test_anomaly_delete_leaves_valid_listings_unchanged(
    spark, data_dir, store_dir, published
):
    boundary_listing = published_advert(
        prix=50_000, surface=500, nb_pieces=7, localisation="750"
    )
    anomalies = [
        published_advert(prix=1, surface=1),
        published_advert(localisation="75"),
    ]
    listings = add_sequential_ids("id", [boundary_listing, *anomalies])
    deliver(data_dir, "published_listings", listings)

    def delete_anomalies():
        report_df = jobs.listings_anomaly_delete(spark, data_dir, store_dir=store_dir)
        return collect_rows(report_df, "total", "lignes_supprimees", "lignes_restantes")

    assert delete_anomalies() == [(1, 1, 2), (1, 0, 2), (0, 0, 2), (1, 0, 2), (1, 1, 1)]
    assert delete_anomalies() == [(0, 0, 1)] * 5
    expected_df = make_df(spark, "published_listings", listings[:1])
    assert_same_rows(published().read("published_listings"), expected_df)


def test_estimated_cardinality_is_close_to_exact_distinct_count(spark):
    data_dir = get_test_data_dir("sf0.1")
    exact_counts = run_sql(
        """
        SELECT file_year, name, count(value), count(DISTINCT value)
        FROM sale_records UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (file_year))))
        GROUP BY name, ROLLUP (file_year)
        """,
        data_dir,
    )
    profile_df = jobs.sale_records_profile_approx(spark, data_dir)
    estimates = {row[:2]: row[2:] for row in collect_rows(profile_df)}
    assert len(estimates) == exact_counts.num_rows
    for year, column, non_null_count, distinct_count in collect_rows(exact_counts):
        assert estimates[year, column][0] == non_null_count
        assert abs(estimates[year, column][1] - distinct_count) <= 0.03 * distinct_count


def test_cardinality_counts_empty_string_and_is_zero_for_empty_table(spark):
    records_df = make_df(spark, "sale_records", [{"file_year": 1, "code_postal": ""}])
    result_df = estimate_cardinality(records_df, "file_year", ["code_postal"])
    assert set(collect_rows(result_df)) == {
        (1, "code_postal", 1, 1),
        (None, "code_postal", 1, 1),
    }
    result_df = estimate_cardinality(records_df.limit(0), "file_year", ["code_postal"])
    assert collect_rows(result_df) == [(None, "code_postal", 0, 0)]


def test_text_profile_does_not_truncate_long_values(spark):
    prefix, padded = "é" * 64, " " * 100 + "N/A"
    values_by_batch = {
        1: [prefix + "b", prefix + "b", prefix + "a", prefix, None],
        2: [prefix + "b", prefix + "a" * 10_000, "ü"],
        3: [prefix + "a", prefix],
        4: [None],
        None: [padded, padded, " " * 100 + "text", "n/a"],
    }
    rows = [
        (batch, value) for batch, values in values_by_batch.items() for value in values
    ]
    df = create_small_df(spark, rows, "batch int, details string")
    columns = (
        "nulls",
        "placeholders",
        "distinct_values",
        "top_value",
        "top_count",
        "duplicate_rows",
    )
    profile = collect_rows(text_profile(df, ["batch"], ["details"]), "batch", *columns)
    assert {row[0]: row[1:] for row in profile} == {
        1: (1, 0, 3, prefix + "b", 2, 1),
        2: (0, 0, 3, prefix + "a" * 10_000, 1, 0),
        3: (0, 0, 2, prefix, 1, 0),
        4: (1, 0, 0, None, 0, 0),
        None: (0, 3, 3, padded, 2, 1),
    }
