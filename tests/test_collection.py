"""Tests for sales file landing, card extraction, the census snapshot and the collection run."""

import json

import pytest

from arpent.errors import InvalidOptionError
from arpent.plans.collection import census, jobs, run, sale_files
from tests.awkward import TABLES, TRICKY_TEXT, document, add_sequential_ids, sale_record
from tests.support import read_csv_records, deliver, make_df, collect_rows


def test_lands_each_year_as_gzip_csv_without_all_null_columns(spark, published):
    null_latitude_record = sale_record(file_year=2020, latitude=None)
    records = [sale_record(adresse_nom_voie=TRICKY_TEXT), null_latitude_record]
    sale_files.collect_sale_files(make_df(spark, "sale_records", records), published())
    paths = sale_files.list_landed_files(published())
    assert read_csv_records(paths[2023], "*.csv.gz") == [
        records[0] | {"file_year": "2023"}
    ]
    assert "latitude" not in read_csv_records(paths[2020], "*.csv.gz")[0]
    report = published().read_json(sale_files.LANDING_REPORT)
    assert report["statut_global"] == "erreur"
    assert report["fichiers"][0]["colonnes_manquantes"] == ["latitude"]


def test_landed_year_is_not_overwritten_unless_forced(
    spark, data_dir, store_dir, published
):
    def run_landing(**options):
        checks_df = jobs.sales_landing_check(
            spark, data_dir, store_dir=store_dir, years=[2023, 2024], **options
        )
        return collect_rows(checks_df, "lignes", "statut")

    deliver(data_dir, "sale_records", [sale_record(), sale_record(file_year=2020)])
    assert run_landing(dry_run=True) == [(0, "dry-run"), (0, "dry-run")]
    assert sale_files.list_landed_files(published()) == {}
    assert run_landing() == [(1, "ok"), (0, "erreur")]
    deliver(data_dir, "sale_records", [sale_record(), sale_record(file_year=2024)])
    assert run_landing() == [(1, "ok"), (1, "ok")]
    assert run_landing(force=True) == [(2, "ok"), (1, "ok")]


def test_card_extraction_writes_placeholders_and_tolerates_malformed_pages(
    spark, data_dir, store_dir, published
):
    # Synthetic pages; all but the first are deliberately malformed.
    pages = [
        '<article class="card"><h3 class="title">Studio</h3>54,5 m² <i>Paris 11e</i></article>',
        '<article class="card"><h3 class="title">never closed',
        '<article class="' + "card " * 20_000,
        "<" * 2_000,
    ]
    rows = [
        {"source": "site_a", "url": "https://a.example", "html": page} for page in pages
    ]
    deliver(data_dir, "listing_pages", add_sequential_ids("page_id", rows))
    jobs.site_a_cards_extract(spark, data_dir, store_dir=store_dir)
    (output_dir,) = published().folders("site_a_cards")
    assert [
        card for card in read_csv_records(output_dir) if card["page_id"] == "1"
    ] == [
        {
            "page_id": "1",
            "position": "1",
            "type": "Studio",
            "prix": "non disponible",
            "surface": "5 m²",
            "nb_pieces": "non disponible",
            "localisation": "Paris 11e",
            "details": "non disponible",
        }
    ]


def test_snapshot_keeps_latest_valid_records_after_malformed_fetch(spark, published):
    def publish(*documents):
        files_df = make_df(
            spark, "open_data_files", add_sequential_ids("file_id", documents)
        )
        return census.publish_snapshot(census.validate_documents(files_df), published())

    record = {"zone": 'é "1"', "area": 2.0, "nested": {"b": None, "a": [1]}}
    publish(
        document("shop_census", {"results": [record, "{}", None, record]}, day=2),
        document("shop_census", {"results": [{"older": True}]}, day=1),
        document("shop_census", {"results": []}, day=3),
    )
    assert publish(document("shop_census", "{")) is None
    ((snapshot_json,),) = collect_rows(published().read(census.SNAPSHOT))
    snapshot = json.loads(snapshot_json)
    assert json.dumps(snapshot["results"]) == json.dumps([record, record])
    assert (snapshot["source"], snapshot["nombre_resultats"]) == ("open_data", 2)
    assert snapshot["genere_le"]


@pytest.fixture
def collect(spark, data_dir, store_dir):
    """Return a function that runs the collection job on input with incomplete sales files."""
    for name in ("open_data_files", "sale_records", "listing_pages"):
        deliver(data_dir, name, TABLES[name])
    return lambda **options: collect_rows(
        jobs.collection_run(spark, data_dir, store_dir=store_dir, **options),
        "position",
        "nom",
        "lignes",
        "statut",
        "statut_global",
    )


def test_run_continues_after_failed_step(collect, published):
    sales_count = sum(record["file_year"] >= 2021 for record in TABLES["sale_records"])
    site_steps = [
        (n, f"site_{letter}", 10, "ok", "erreur")
        for n, letter in enumerate("dbcae", start=3)
    ]
    expected = [
        (1, "shop_census", 1, "ok", "erreur"),
        (2, "sales", sales_count, "erreur", "erreur"),
    ]
    assert collect() == expected + site_steps
    store = published()
    assert all(store.has(f"{site}_cards") for _, site, *_ in site_steps)
    assert "erreur" in store.read_text("collection_sales.log")


def test_fail_fast_run_stops_at_first_failure_and_writes_report(collect, published):
    assert [step[1] for step in collect(continue_on_error=False)] == [
        "shop_census",
        "sales",
    ]
    assert published().read_json(run.RUN_REPORT)["statut_global"] == "erreur"


def test_step_selection_and_dry_run(collect, published):
    selected_steps = collect(only=["sales", "site_a"], skip=["sales"], dry_run=True)
    assert selected_steps == [(6, "site_a", 0, "dry-run", "ok")]
    assert not published().has("site_a_cards")
    with pytest.raises(InvalidOptionError, match="site_z"):
        collect(skip=["site_z"])


def test_step_exception_is_logged_as_failure(published):
    (result,) = run.run_steps({"broken": lambda: 1 / 0}, published())
    assert result.statut == "erreur" and result.duree_secondes >= 0
    assert "ZeroDivisionError" in published().read_text("collection_broken.log")
