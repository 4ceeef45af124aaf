"""Tests for cleaning raw sales files and loading the sales table."""

from datetime import date

import pytest

from arpent.errors import MissingInputError
from arpent.plans.sales import cleaning, jobs
from tests.awkward import flat_sale, sale_record
from tests.support import (
    assert_matches_sql,
    read_csv_records,
    deliver,
    make_df,
    count_spark_jobs,
    capture_plan_nodes,
    collect_rows,
)


def test_cleans_raw_sales_csv(spark, data_dir, tmp_path):
    with pytest.raises(MissingInputError, match="no yearly sale file"):
        jobs.sales_clean(spark, data_dir, csv_dir=str(tmp_path))
    record = sale_record(
        code_postal="75116.0", nom_commune="NA", nombre_pieces_principales="2.0"
    )
    del record["file_year"], record["adresse_nom_voie"]
    path = tmp_path / "75-2023.csv"
    path.write_text(", ".join(record).upper() + "\n" + ",".join(record.values()) + "\n")
    assert collect_rows(jobs.sales_clean(spark, data_dir, csv_dir=str(tmp_path))) == [
        (
            "2023-1",
            date(2023, 3, 15),
            2023,
            3,
            500_000.0,
            10_000.0,
            50.0,
            2,
            "Appartement",
            "75116",
            16,
            None,
            None,
            2.38,
            48.86,
        )
    ]


def test_outputs_are_deduplicated_and_overwritten_on_rerun(spark, published):
    late_duplicate = sale_record(file_year=2024, valeur_fonciere="5e5")
    records = [
        sale_record(),
        sale_record(),
        sale_record(id_mutation="2023-2"),
        late_duplicate,
    ]
    cleaning.publish_clean_sales(
        make_df(spark, "sale_records", records), [2023, 2024], published()
    )
    store = published()
    expected = {"lignes_par_annee": {"2023": 2, "2024": 1}, "lignes_total": 2}
    assert store.read_json(cleaning.CLEANING_REPORT) == expected
    assert [
        len(read_csv_records(folder)) for folder in store.folders(cleaning.YEARLY_SALES)
    ] == [2, 1]

    cleaning.publish_clean_sales(
        make_df(spark, "sale_records", [late_duplicate]), [2024], store
    )
    assert published().partitions(cleaning.YEARLY_SALES) == ["2024"]
    assert published().read(cleaning.CLEAN_SALES).count() == 1


def test_deduplication_runs_once_for_both_outputs(spark, published):
    records_df = make_df(
        spark, "sale_records", [sale_record(), sale_record(file_year=2024)]
    )
    store = published()
    job_count = count_spark_jobs(
        spark, lambda: cleaning.publish_clean_sales(records_df, [2023, 2024], store)
    )
    # One job for the shuffle, one to materialize the cache and two for the writes.
    assert job_count == 4


def test_deduplicates_rows_with_nulls_and_reports_empty_years(spark, published):
    def publish_and_read_report(*records):
        records_df = make_df(spark, "sale_records", records)
        cleaning.publish_clean_sales(records_df, [2023, 2024], published())
        return published().read_json(cleaning.CLEANING_REPORT)

    sale_with_nulls = sale_record(id_mutation=None, date_mutation=None, nom_commune="")
    house_sale = sale_record(file_year=2024, type_local="Maison")
    expected = {"lignes_par_annee": {"2023": 1, "2024": 0}, "lignes_total": 1}
    assert (
        publish_and_read_report(sale_with_nulls, sale_with_nulls, house_sale)
        == expected
    )
    assert publish_and_read_report(house_sale) == {
        "lignes_par_annee": {"2023": 0, "2024": 0},
        "lignes_total": 0,
    }
    assert published().read(cleaning.CLEAN_SALES).isEmpty()
    assert published().partitions(cleaning.YEARLY_SALES) == []


def test_rerun_includes_new_sale_for_already_ingested_year(spark, data_dir, store_dir):
    for sale_number in (1, 2):
        deliver(
            data_dir, "sale_records", [sale_record(id_mutation=f"2023-{sale_number}")]
        )
        assert (
            jobs.sales_clean(spark, data_dir, store_dir=store_dir).count()
            == sale_number
        )


def test_load_can_reuse_latest_cleaned_sales(spark, data_dir, store_dir):
    deliver(data_dir, "flat_sales", [])
    deliver(data_dir, "sale_records", [sale_record()])
    with pytest.raises(MissingInputError, match=cleaning.CLEAN_SALES):
        jobs.sales_table_load(spark, data_dir, store_dir=store_dir, clean_first=False)
    jobs.sales_clean(spark, data_dir, store_dir=store_dir)
    deliver(data_dir, "sale_records", [sale_record(id_mutation="2023-2")])
    report_df = jobs.sales_table_load(
        spark, data_dir, store_dir=store_dir, clean_first=False
    )
    assert collect_rows(report_df) == [(2023, 0, 1, 0, 1, 500_000.0)]


def test_load_is_idempotent_and_records_rejection_reasons(
    spark, data_dir, store_dir, published
):
    deliver(data_dir, "flat_sales", [flat_sale(id=40, annee_vente=2023)])
    records = [
        sale_record(valeur_fonciere="500000.005"),
        sale_record(valeur_fonciere="600000"),
        sale_record(id_mutation="x" * 51, nom_commune=None),
    ]
    deliver(data_dir, "sale_records", records)

    def run_load():
        return collect_rows(jobs.sales_table_load(spark, data_dir, store_dir=store_dir))

    assert run_load() == [(2023, 1, 2, 1, 3, 1_600_000.01)]
    assert run_load() == [(2023, 3, 0, 0, 3, 1_600_000.01)]
    ids = sorted(
        sale_id for (sale_id,) in collect_rows(published().read("flat_sales"), "id")
    )
    assert ids[0] == 40 and len(set(ids)) == 3
    reasons = collect_rows(published().read("flat_sales_rejected"), "reasons")
    assert reasons == [(["nom_commune is null", "id_mutation exceeds 50 characters"],)]


def test_load_scans_existing_and_appended_sales_once_each(spark, data_dir):
    deliver(data_dir, "flat_sales", [flat_sale(id=40)])
    deliver(data_dir, "sale_records", [sale_record()])
    plan_nodes = capture_plan_nodes(
        spark, lambda: jobs.sales_table_load(spark, data_dir).collect()
    )
    scans = [node for node in plan_nodes if node.startswith("Scan parquet")]
    assert sum("/flat_sales.parquet" in scan for scan in scans) == 1
    assert sum("/flat_sales/" in scan for scan in scans) == 1


def test_load_handles_null_dates_duplicates_and_unmatched_years(spark, data_dir):
    year_by_id = {1: 2020, 2: 2023, 3: None}
    existing_sales = [
        flat_sale(id=sale_id, annee_vente=year) for sale_id, year in year_by_id.items()
    ]
    null_price_sale = flat_sale(id=None, annee_vente=2019, valeur_fonciere=None)
    deliver(
        data_dir, "flat_sales", [*existing_sales, existing_sales[0], null_price_sale]
    )
    records = [
        sale_record(),
        sale_record(),
        sale_record(date_mutation=None),
        sale_record(date_mutation="2024-01-02", valeur_fonciere="500000.005"),
        sale_record(date_mutation="2025-01-02", nom_commune=None),
    ]
    deliver(data_dir, "sale_records", records)
    assert_matches_sql(
        jobs.sales_table_load(spark, data_dir), "sales_table_load", data_dir
    )


def test_subsequent_load_counts_only_its_own_rows_and_does_not_reuse_ids(
    spark, data_dir, store_dir, published
):
    def run_load(record):
        deliver(data_dir, "sale_records", [record])
        report = collect_rows(
            jobs.sales_table_load(spark, data_dir, store_dir=store_dir)
        )
        return report, collect_rows(published().read("flat_sales"), "id")

    deliver(data_dir, "flat_sales", [])
    run_load(sale_record())
    report, used_ids = run_load(sale_record(id_mutation="2023-2"))
    assert report == [(2023, 1, 2, 0, 3, 1_500_000.0)]
    with published().transaction() as txn:
        txn.replace("flat_sales", txn.read("flat_sales").limit(0))
    report, new_ids = run_load(sale_record(id_mutation="2023-3"))
    assert report == [(2023, 0, 3, 0, 3, 1_500_000.0)] and min(new_ids) > max(used_ids)
