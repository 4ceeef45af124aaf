"""Boundary-value tests with hand-written expected results. All test data is synthetic."""

from datetime import timedelta

import pytest

from arpent.catalogue import get_all_jobs
from tests.awkward import (
    NOON,
    make_account,
    address,
    document,
    flat_sale,
    log_line,
    add_sequential_ids,
    prediction,
    published_advert,
    raw_advert,
    sale_record,
)
from tests.support import deliver, collect_rows

KEY_COLUMNS = {
    "listing_pages": "page_id",
    "open_data_files": "file_id",
    "api_log": "line_id",
}
KEY_COLUMNS |= {"map_elements": "row_id", "sale_records": None, "accounts": None}


@pytest.fixture
def given(data_dir):
    """Return a function that writes input tables, adding sequential IDs to those with a key."""

    def write_tables(**tables: list[dict]) -> None:
        for name, rows in tables.items():
            key = KEY_COLUMNS.get(name, "id")
            deliver(data_dir, name, add_sequential_ids(key, rows) if key else rows)

    return write_tables


@pytest.fixture
def result(spark, data_dir):
    """Return a function that runs a job on the input tables and sorts its rows by repr."""

    def run_job(job_name: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_rows(get_all_jobs()[job_name](spark, data_dir), *columns), key=repr
        )

    return run_job


def div(class_name: str, content: str) -> str:
    return f'<div class="{class_name}">{content}</div>'


NESTED_CARD = div(
    "card",
    div(
        "top",
        div("title", "Appartement &bull; <div>3 pi&egrave;ces</div> 54,5 m&#178;"),
    )
    + div("price", "<div><div>500</div></div>&#x202F;000 &euro;")
    + div("price-m2", "9&nbsp;174 &#128;/m&sup2;")
    + div("place", "<div>" * 200 + "Paris 75011" + "</div>" * 200)
    + div("facts", div("fact", "<div>61</div> m²") + div("fact", "4 pièces"))
    + div("tag", "<div>Cave</div> &amp;amp; box")
    + '<p class="blurb">L&#39;id&eacute;al &nope;</p>',
)
PRICE = "500 000 €"
PER_M2 = "9 174 €/m²"
PLACE = "Paris 75011"
BLURB = "L'idéal &nope;"
TITLE = "Appartement • 3 pièces 54,5 m²"
CARD_TEXT = f"{TITLE} {PRICE} {PER_M2} {PLACE} 61 m² 4 pièces Cave &amp; box {BLURB}"
NESTED_FIELDS = {
    "site_a": (TITLE, PRICE, "5 m²", "3 pièces", "PARIS 75011", BLURB),
    "site_b": ("Appartement", PRICE, "61 m²", "4 pièces", PLACE, BLURB),
    "site_c": (TITLE, PRICE, PER_M2, "61 m²", "4 pièces", PLACE, CARD_TEXT),
    "site_d": (
        "Appartement",
        PRICE,
        PER_M2,
        "5 m²",
        "3 pièces",
        PLACE,
        "Cave &amp; box",
    ),
    "site_e": ("Appartement", PRICE, "54.5 m²", "3 pièces", PLACE, BLURB),
}


def make_page(site: str, html: str) -> dict:
    return {"source": site, "url": "https://site.example", "html": div("list", html)}


@pytest.mark.parametrize(("site", "fields"), NESTED_FIELDS.items())
def test_extracts_cards_with_nested_tags_and_entities(given, result, site, fields):
    given(
        listing_pages=[
            make_page(site, NESTED_CARD + div("card", div("card-title", "x")))
        ]
    )
    first, second = result(f"{site}_cards_extract")
    assert first == (1, 1, *fields) and second[:4] == (1, 2, None, None)


def test_refresh_deduplicates_captured_cards_into_one_golden_listing(given, result):
    given(
        listing_pages=[
            make_page("site_e", NESTED_CARD * 2),
            make_page("site_a", NESTED_CARD),
        ]
    )
    assert result("captured_listings_refresh") == [
        ("site_e", "Appartement", 500_000.0, 54.5, 9_174.31, 3, "75011")
    ]


def test_sales_audit_counts_only_first_rejection_reason(given, result):
    overrides = [
        {"type_local": "Maison", "valeur_fonciere": None},
        {"valeur_fonciere": "500000,5", "latitude": None},
        {"latitude": "NaN", "code_postal": "92100"},
        {"code_postal": "92100", "surface_reelle_bati": "1"},
        {"valeur_fonciere": "149999"},
        {"valeur_fonciere": "150000"},
        {"valeur_fonciere": "1250000", "date_mutation": "2023-02-30"},
    ]
    given(sale_records=[sale_record(**override) for override in overrides])
    assert result("sales_cleaning_audit") == [(2023, 7, 1, 1, 1, 1, 1, 2, 1)]


def test_listings_audit_counts_only_first_failed_step(given, result):
    overrides = [
        {},
        {"prix": "550000"},
        {"type": "Péniche"},
        {"localisation": "75116"},
        {"prix": "non disponible"},
        {"prix": "100 €"},
        {"surface": None, "details": "Belle vue, 50 m²"},
    ]
    given(scraped_listings=[raw_advert(**override) for override in overrides])
    # The last listing's area is filled from its text, but its price per m² is still missing.
    row_counts = (7, 1, 1, 1, 2, 1, 1)
    missing = (1, 1, 0, 2)
    filled = (0, 1, 0, 0)
    assert result("listings_cleaning_audit") == [
        ("site_a", *row_counts, *missing, *filled)
    ]
    assert result("listings_postal_code_counts") == [("75018", 4, 2), (None, 1, 0)]


def test_profiles_distinguish_nulls_placeholders_and_duplicates(given, result):
    values = [None, None, "\xa0N/A ", "", "b", "b", "a", "a"]
    given(
        sale_records=[
            sale_record(nom_commune=value, latitude=None) for value in values
        ],
        scraped_listings=[raw_advert(details=value) for value in values],
    )
    mixed = (8, 2, 2, 4, 4, "a", 2, 3)
    all_null = (8, 8, 0, 8, 0, None, 0, 3)
    expected_sales_profile = {
        (2023, "nom_commune", *mixed),
        (2023, "latitude", *all_null),
    }
    assert expected_sales_profile < set(result("sale_records_profile"))
    assert {("details", *mixed), ("prix_m2", *all_null)} < set(
        result("scraped_listings_profile")
    )


def test_value_counts_keep_top_twenty_postal_codes_with_nulls_last(given, result):
    codes = ["75020", "75020", None, *(f"750{number:02d}" for number in range(1, 20))]
    given(sale_records=[sale_record(code_postal=code) for code in codes])
    rows = result(
        "sale_records_value_counts", "column_name", "position", "value", "n_rows"
    )
    ranked = sorted(row[1:] for row in rows if row[0] == "code_postal")
    assert (len(ranked), ranked[0], ranked[-1]) == (
        20,
        (1, "75020", 2),
        (20, "75019", 1),
    )


def test_sales_anomaly_rules_accept_boundary_values_and_flag_outliers(given, result):
    limits = {"prix_m2": 2_000, "surface_reelle_bati": 300, "latitude": 48.9}
    limits["valeur_fonciere"] = 50_000
    outliers = {
        "prix_m2": 1_999.99,
        "surface_reelle_bati": 300.01,
        "latitude": 48.900001,
    }
    sales = [
        limits,
        limits | outliers,
        {"longitude": None, "surface_reelle_bati": 31.99},
    ]
    given(flat_sales=[flat_sale(nombre_pieces_principales=4, **sale) for sale in sales])
    violations = [
        (2, "coordonnees_hors_paris"),
        (2, "prix_m2_aberrant"),
        (2, "surface_aberrante"),
        (3, "Nombre de pièces incohérent"),
        (3, "coordonnees_manquantes"),
    ]
    assert result("sales_anomaly_rows", "id", "type_anomalie") == violations
    totals = {rule: 1 for _, rule in violations} | {"prix_total_aberrant": 0}
    assert dict(result("sales_anomaly_summary")) == totals


def test_account_constraints_at_boundary_values(given, result):
    emails = [
        "e" * 255,
        "e" * 256,
        "A@mail.example",
        "a@mail.example",
        " a@mail.example",
        "\t",
    ]
    given(
        accounts=[
            make_account(user_id, email=email)
            for user_id, email in enumerate(emails, start=1)
        ],
        prediction_history=[prediction(1, predicted_price=0), prediction(9, surface=0)],
        address_history=[
            address(1, latitude=-90),
            address(1, longitude=180.000001, address=" "),
        ],
    )
    report = result("account_constraint_report")
    assert len(report) == 14 and [row for row in report if row[3]] == [
        ("accounts", "email_duplicate", 6, 2, 3),
        ("accounts", "email_too_long", 6, 1, 2),
        ("address_history", "address_blank", 2, 1, 2),
        ("address_history", "longitude_out_of_range", 2, 1, 2),
        ("prediction_history", "surface_not_positive", 2, 1, 2),
        ("prediction_history", "user_unknown", 2, 1, 2),
    ]


def test_filter_options_keep_outliers_but_parse_postal_codes_strictly(given, result):
    outlier_sale = flat_sale(annee_vente=2021, prix_m2=0, arrondissement=21)
    outlier_sale["nombre_pieces_principales"] = 0
    outlier_listing = published_advert(
        localisation="75116", surface=0, nb_pieces=10, source="Site_d"
    )
    given(
        flat_sales=[flat_sale(), outlier_sale],
        published_listings=[published_advert(), outlier_listing],
    )
    assert result("sales_filter_options") == [
        (2021, 2025, 500_000.0, 500_000.0, 0.0, 10_000.0, 50.0, 50.0, [11, 21], [0, 2])
    ]
    assert result("listings_filter_options") == [
        (0.0, 50.0, [15], [2, 10], ["Site_d", "site_c"])
    ]


def test_histogram_bins_include_lower_bound(given, result):
    given(
        flat_sales=[
            flat_sale(prix_m2=price)
            for price in (-0.01, 0, 999.99, 1_000, 15_999.99, 16_000)
        ],
        published_listings=[
            published_advert(prix=price)
            for price in (-1, 250_000, 2_999_999.99, 3e6, 9e6)
        ],
    )
    sales_bins = result("sales_price_histogram", "label", "nb_ventes")
    assert len(sales_bins) == 16 and [row for row in sales_bins if row[1]] == [
        ("0 € – 1000 €", 2),
        ("1000 € – 2000 €", 1),
        ("15000 € – 16000 €", 1),
    ]
    listings_bins = result("listings_price_histogram")
    assert len(listings_bins) == 13 and sorted(
        row for row in listings_bins if row[2]
    ) == [
        (2, "250 k€ – 500 k€", 1),
        (12, "2750 k€ – 3000 k€", 1),
        (13, "3 M€ et plus", 2),
    ]


def test_size_buckets_include_upper_bound_and_require_both_sales_and_listings(
    given, result
):
    sale_values = [
        (20, 1, 9_000),
        (20, 0, 11_000),
        (100.01, 7, 8_000),
        (0, 3, 1),
        (100, 5, 6_000),
    ]
    sales = [
        flat_sale(
            surface_reelle_bati=area, nombre_pieces_principales=rooms, prix_m2=price
        )
        for area, rooms, price in sale_values
    ]
    listing_values = [(0.01, 1, 12_000), (20.01, 0, 1), (300, 5, 15_000)]
    given(
        flat_sales=[*sales, sales[0] | {"annee_vente": 2024}],
        published_listings=[
            published_advert(surface=area, nb_pieces=rooms, prix_m2=price)
            for area, rooms, price in listing_values
        ],
    )
    assert result("asking_vs_sold_area_bracket") == [
        ("0-20 m²", 1, 2, 1, 10_000.0, 12_000.0),
        ("100 m² et +", 5, 1, 1, 8_000.0, 15_000.0),
    ]
    assert result("asking_vs_sold_rooms") == [
        ("1 pièce", 1, 1, 1, 9_000.0, 12_000.0),
        ("5 pièces et +", 5, 2, 1, 7_000.0, 15_000.0),
    ]


def test_place_deduplication_keeps_first_valid_record(given, result):
    def make_element(osm_id: int, tags: dict, **overrides) -> dict:
        return {
            "type": "node",
            "id": osm_id,
            "lat": 48.0,
            "lon": 2.0,
            "tags": tags,
        } | overrides

    school = {
        "shop": "vacant",
        "amenity": "school",
        "school:FR": "lycée",
        "name": "",
        "brand": "B",
    }
    given(
        map_elements=[
            make_element(1, {"shop": "bakery"}),
            make_element(1, {"shop": "bakery", "amenity": "pharmacy", "name": "First"}),
            make_element(1, {"shop": "books", "name": "Later"}),
            make_element(1, school, type="way", center={"lat": 90.0, "lon": -180.0}),
            make_element(2, school, center={"lat": 48.0, "lon": None}),
        ]
    )
    assert result("map_places_classify") == [
        ("osm:node:1", "First", "commerce", "bakery", 48.0, 2.0),
        ("osm:way:1", "B", "education", "lycée", 90.0, -180.0),
    ]


def test_transit_stops_aggregate_lines_and_fall_back_to_defaults(given, result):
    point = {"stop_lat": "48.5", "stop_lon": "2"}
    records = [
        {"stop_id": "s", "stop_name": "Unplaced", "shortname": "1"},
        {
            "stop_id": "s",
            "stop_name": "Gare",
            "mode": "Metro",
            "shortname": "9",
            **point,
        },
        {
            "stop_id": "s",
            "mode": "Bus",
            "shortname": "10",
            "pointgeo": {"lat": 1, "lon": 1},
        },
        {"stop_id": "", **point},
    ]
    lines = [{"code": "", "name": "B"}, {"code": "A"}]
    area = {"coord": {"lat": "48.5", "lon": "2"}, "lines": lines}
    nearby = [{"id": "no point"}, {"id": "e", "distance": "far", "stop_area": area}]
    given(
        open_data_files=[
            document("stop_lines", {"results": records}),
            document("stop_areas", {"places_nearby": nearby}),
            document("stop_areas", "{"),
        ]
    )
    assert result("transit_stops_collapse") == [
        (
            "Arrêt sans nom:48.500000:2.000000",
            "Arrêt sans nom",
            "Transport",
            [],
            [],
            48.5,
            2.0,
        ),
        ("s", "Gare", "Bus, Metro", ["Bus", "Metro"], ["10", "9"], 48.5, 2.0),
    ]
    assert result("transit_stop_areas") == [
        (2, 2, "e", "Arrêt sans nom", "Transport", [], ["A", "B"], 48.5, 2.0, 0)
    ]


def test_latency_buckets_include_upper_bound(given, result):
    given(
        api_log=[
            {"line": log_line(duration_ms=ms)} for ms in (50, 50.5, 10_000, 19_899.5)
        ]
    )
    buckets = result("request_latency_buckets", "le", "requests", "sum_seconds")
    middle = dict.fromkeys(["0.1", "0.25", "0.5", "1.0", "2.5", "5.0"], 2)
    assert {le: count for le, count, _ in buckets} == {
        "0.05": 1,
        **middle,
        "10.0": 3,
        "+Inf": 4,
    }
    assert {seconds for *_, seconds in buckets} == {30.0}
    assert result("request_latency_totals") == [("api", 4, 7.5, 10.0)]


def test_error_burst_requires_three_errors_in_ten_minute_window(given, result):
    errors = [(0, 500), (59, 599), (599.999999, 503), (30, 499)]
    route = "/prediction/prix"
    lines = [
        log_line(offset, http_route=route, http_status_code=code)
        for offset, code in errors
    ]
    given(api_log=[{"line": line} for line in [*lines, log_line(http_status_code=500)]])
    counts = [2] * 9 + [3] + [1] * 9
    assert sorted(result("stream_service_error_bursts")) == [
        ("model", NOON + timedelta(minutes=minute), count, count == 3)
        for minute, count in enumerate(counts, start=1)
    ]
