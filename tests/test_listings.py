"""Tests for listing field parsing and the raw-to-golden pipeline."""

import random
import re

import pytest

from arpent.errors import MissingInputError
from arpent.plans.listings import fields, jobs, levels, refresh, site_files
from tests.awkward import (
    TABLES,
    TRICKY_TEXT,
    add_sequential_ids,
    published_advert,
    raw_advert,
)
from tests.support import (
    assert_maps,
    assert_same_rows,
    read_csv_records,
    deliver,
    make_df,
    collect_rows,
)


@pytest.mark.parametrize(
    ("column", "expected"),
    [
        (
            "prix",
            {
                "550 000,50 € FAI 3 %": 550_000.5,
                "1.234.567 €": None,
                "Sur demande": None,
            },
        ),
        ("surface", {"54 m²": 54.0, "54,5 M2": 54.5, "non disponible": None}),
        ("prix_m2", {"soit 10 185 € / m2": 10_185.0, "0,125": 0.12, None: 10_185.19}),
        ("nb_pieces", {"3 pièces": 3, "Studio 2": 1, "T2 bis": 2, "pièces": None}),
        ("type", {"villa": "Maison", "PARKING à vendre": "Parking", "n/a": None}),
        ("localisation", {"PARIS 75018": "75018", "Paris XI": "Xi", "Paris": None}),
    ],
)
def test_normalizes_scraped_fields(spark, column, expected):
    listings = add_sequential_ids(
        "id", [raw_advert(**{column: text}) for text in expected]
    )
    normalized_df = levels.normalize(make_df(spark, "scraped_listings", listings))
    assert collect_rows(normalized_df, column) == list(zip(expected.values()))


def test_free_text_can_override_excluded_property_type(spark):
    texts = [None, "grand appartement", "bonne localisation"]
    listings = add_sequential_ids(
        "id", [raw_advert(type="Péniche", details=text) for text in texts]
    )
    actual = collect_rows(
        levels.normalize(make_df(spark, "scraped_listings", listings)),
        "type",
        "excluded",
    )
    assert actual == [("Péniche", True), ("Appartement", False), ("Locaux", False)]


def test_resolves_paris_postal_code(spark):
    valid = {"Paris 11e": "75011", "1er arrondissement": "75001", "12 rue X": "75012"}
    invalid = dict.fromkeys(["Paris 75116", "11e 75116", "Paris 11è", "21e", "Neuilly"])
    assert_maps(
        spark,
        fields.resolve_paris_postal_code(fields.normalize_location("x")),
        valid | invalid,
    )


@pytest.mark.parametrize(
    ("amount", "plain_pattern"),
    [
        ("prix", r"(\d[\d\s]{2,})\s*€"),
        ("surface", r"(\d+(?:[,.]\d+)?)\s*m[²2]"),
        ("prix_m2", r"(\d[\d\s]*)\s*€\s*/\s*m[²2]"),
        ("nb_pieces", r"(\d+)\s*pi[eè]ce"),
    ],
)
def test_linear_time_regexes_match_backtracking_equivalents(
    spark, amount, plain_pattern
):
    rng = random.Random(3)
    tokens = [
        "1",
        "20",
        " ",
        "\xa0",
        "\n",
        ",",
        ".",
        "€",
        "€/m2",
        "/",
        "m²",
        "m2",
        "pièce",
        "x",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(4000)}

    def extract_expected(text: str) -> float | None:
        match = re.search(plain_pattern, text)
        return float("".join(match[1].split()).replace(",", ".")) if match else None

    assert_maps(
        spark,
        fields.extract_amounts_from_text("x")[amount],
        {text: extract_expected(text) for text in texts},
    )


def test_extracts_amount_at_end_of_very_long_text(spark):
    text = "1 " * 500_000 + "puis 250 000 €"
    assert_maps(spark, fields.extract_amounts_from_text("x")["prix"], {text: 250_000.0})


def test_listings_round_trip_through_site_files(spark, data_dir, store_dir, published):
    listings = [
        raw_advert(source="site_a", details=TRICKY_TEXT, prix_m2="dropped", type="NA"),
        raw_advert(source="site_c", details="non disponible", prix_m2=" 9 ", type=""),
        raw_advert(source="elsewhere"),
    ]
    deliver(data_dir, "scraped_listings", add_sequential_ids("id", listings))
    merged_df = jobs.listings_source_merge(spark, data_dir, store_dir=store_dir)
    assert sorted(
        collect_rows(merged_df, "id", "source", "type", "details", "prix_m2")
    ) == [
        (1, "site_a", None, TRICKY_TEXT, None),
        (2, "site_c", None, "non disponible", " 9 "),
    ]
    paths = {
        site: published().folders(f"{site}_listings")[0]
        for site in site_files.SITE_COLUMNS
    }
    assert list(read_csv_records(paths["site_c"])[0])[2:4] == ["prix", "prix_m2"]
    with pytest.raises(MissingInputError, match="nowhere"):
        site_files.merge_site_files(spark, paths | {"site_b": f"{data_dir}/nowhere"})


def test_merge_requires_csv_file_for_every_site(spark, data_dir, tmp_path):
    for listing_id, (site, columns) in enumerate(site_files.SITE_COLUMNS.items()):
        with pytest.raises(MissingInputError, match=site):
            jobs.listings_source_merge(spark, data_dir, csv_dir=str(tmp_path))
        rows = (columns, (str(listing_id), *columns[1:]))
        (tmp_path / f"{site}.csv").write_text(
            "".join(",".join(row) + "\n" for row in rows)
        )
    merged_df = jobs.listings_source_merge(spark, data_dir, csv_dir=str(tmp_path))
    assert sorted(collect_rows(merged_df, "id", "source", "prix_m2"))[1:3] == [
        (1, "site_b", None),
        (2, "site_c", "prix_m2"),
    ]


def test_error_message_names_missing_input(spark, data_dir, store_dir):
    with pytest.raises(MissingInputError, match="details, prix_m2"):
        levels.normalize(
            make_df(spark, "scraped_listings", []).drop("details", "prix_m2")
        )
    with pytest.raises(MissingInputError, match=refresh.MASTER):
        jobs.listings_golden(spark, data_dir, store_dir=store_dir, new_master=False)


def test_refresh_writes_each_layer_and_reports_dropped_rows(spark, published):
    listings = [
        raw_advert(),
        raw_advert(prix="550000"),
        raw_advert(type="Viager"),
        raw_advert(localisation="Neuilly"),
        raw_advert(nb_pieces=None),
        raw_advert(nb_pieces=None, details="2 pièces"),
        raw_advert(prix="49 999 €"),
    ]
    refresh.refresh_layers(
        make_df(spark, "scraped_listings", add_sequential_ids("id", listings)),
        published(),
    )
    store = published()
    assert store.read(refresh.SOURCE).count() == 7
    assert len(read_csv_records(store.folders(refresh.MASTER)[0], delimiter=";")) == 5
    assert sorted(collect_rows(store.read(refresh.GOLDEN), "id")) == [(1,), (6,)]

    def read_nonzero_counts(report: str) -> dict[str, int]:
        return {name: count for name, count in store.read_json(report).items() if count}

    master_counts = {"raw_rows": 7, "excluded_type": 1, "duplicates": 1, "rows": 5}
    golden_counts = {
        "filled_nb_pieces": 1,
        "outside_paris": 1,
        "incomplete": 1,
        "rows": 3,
    }
    anomaly_counts = {
        "prix_aberrant": 1,
        "prix_m2_aberrant": 1,
        "removed": 1,
        "remaining": 2,
    }
    assert read_nonzero_counts(refresh.MASTER_REPORT) == master_counts
    assert read_nonzero_counts(refresh.GOLDEN_REPORT) == golden_counts
    assert read_nonzero_counts(refresh.ANOMALY_REPORT) == anomaly_counts
    with store.transaction() as txn:
        refresh.remove_anomalies(txn)
    assert read_nonzero_counts(refresh.ANOMALY_REPORT) == {"remaining": 2}


def test_refresh_is_atomic_and_independent_of_row_order(spark, published, monkeypatch):
    listings = TABLES["scraped_listings"]
    refresh.refresh_layers(make_df(spark, "scraped_listings", listings), published())
    store_before = published()
    reversed_df = make_df(spark, "scraped_listings", listings[::-1])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "remove_anomalies", lambda txn: 1 / 0)
        refresh.refresh_layers(reversed_df, published())
    assert published().locations() == store_before.locations()
    refresh.refresh_layers(reversed_df, published())
    assert_same_rows(
        published().read(refresh.GOLDEN), store_before.read(refresh.GOLDEN)
    )


def test_load_appends_with_new_ids_and_is_idempotent(
    spark, data_dir, store_dir, published
):
    deliver(data_dir, "published_listings", [published_advert(id=1, source="site_a")])
    deliver(
        data_dir,
        "scraped_listings",
        add_sequential_ids("id", [raw_advert(), raw_advert(type=None)]),
    )

    def run_load():
        report_df = jobs.listings_table_load(spark, data_dir, store_dir=store_dir)
        return {layer: counts for layer, _, *counts in collect_rows(report_df)}

    assert run_load() == {
        "source": [0, 2, 0, 2],
        "master": [0, 2, 0, 2],
        "golden": [1, 1, 1, 2],
    }
    assert run_load() == dict.fromkeys(["source", "master", "golden"], [2, 0, 0, 2])
    assert len(set(collect_rows(published().read("published_listings"), "id"))) == 2
    rejected_df = published().read("published_listings_rejected")
    assert collect_rows(rejected_df, "id", "reasons") == [(2, ["type is null"])]
