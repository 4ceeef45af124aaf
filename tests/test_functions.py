"""Unit tests for column expressions, using hand-picked values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arpent.functions import display, districts, html, json_values, parsing, text
from tests.support import assert_maps


def test_whitespace_includes_non_breaking_spaces(spark):
    assert_maps(spark, text.trim_whitespace("x"), {"  a\xa0b \n": "a\xa0b", "​": "​"})
    assert_maps(
        spark, text.collapse_whitespace("x"), {"\t1 \xa0rue X ": "1 rue X", " ": ""}
    )


def test_is_placeholder_matches_full_string_ignoring_case(spark):
    placeholders = dict.fromkeys(
        ["", " \n", "N/A", "\xa0NON RENSEIGNÉ ", "nan", "None"], True
    )
    non_placeholders = dict.fromkeys(
        ["nana", "na\nna", "non  disponible", "non disponible."], False
    )
    assert_maps(
        spark, text.is_placeholder("x"), placeholders | non_placeholders | {None: None}
    )


def test_mask_never_reveals_full_string(spark):
    expected = {
        "71 Rue des Essais": "71 Rue d...",
        "12345678": "********",
        "😀é": "**",
        "": "",
    }
    assert_maps(spark, text.mask(F.col("x")), expected)


def test_parse_dot_decimal_accepts_only_finite_decimals(spark):
    valid = {" -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0}
    invalid = dict.fromkeys(
        ["1,5", "NaN", "inf", "1e999", "12d", "0x1p4", "1 2", "", ".", None]
    )
    assert_maps(spark, parsing.parse_dot_decimal(F.col("x")), valid | invalid)


def test_parse_iso_date_accepts_only_valid_complete_dates(spark):
    invalid = dict.fromkeys(
        ["2023-02-29", "2023-2-3", "2023", "2023-02-03T10:00", "0000-01-01"]
    )
    assert_maps(
        spark,
        parsing.parse_iso_date(F.col("x")),
        {"2024-02-29": date(2024, 2, 29)} | invalid,
    )


def test_parse_iso_timestamp_returns_utc_regardless_of_session_time_zone(spark):
    two_pm = datetime(2026, 6, 14, 14)
    equivalent_inputs = [
        "2026-06-14T14:00:00",
        "2026-06-14 14:00",
        "2026-06-14T14:00Z",
        "20260614T140000Z",
        "2026-06-14T16:00:00+02:00",
        "2026-06-14T12:30:00-0130",
        "2026-06-14T15:00+01",
    ]
    fractional_seconds = {
        "2026-06-14T14:00:00,5": two_pm.replace(microsecond=500_000),
        "2026-06-14T14:00:00.1234569Z": two_pm.replace(microsecond=123_456),
    }
    invalid = dict.fromkeys(
        ["2026-06-14", "now", "2026-06-14T25:00:00Z", "2026-06-14T14:00 CET"]
    )
    expected = dict.fromkeys(equivalent_inputs, two_pm) | fractional_seconds | invalid
    assert_maps(spark, parsing.parse_iso_timestamp(F.col("x")), expected)


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (districts.district_strict, [11, None, None, None, None]),
        (districts.district_last_two, [11, 21, 16, None, None]),
        (districts.district_within, [11, 21, None, 11, 11]),
    ],
)
def test_district_parsers(spark, reader, expected):
    locations = ["75011", "75021", "75116", "75011 Paris", "75011\n"]
    assert_maps(spark, reader("x"), dict(zip(locations, expected, strict=True)))


def test_display_formatting_rounds_half_to_even(spark):
    amounts = {
        Decimal("1550000.50"): "1 550 000 €",
        Decimal("-1001.50"): "-1 002 €",
        None: "—",
    }
    assert_maps(spark, display.format_euros("x"), amounts, "decimal(12,2)")
    areas = {
        Decimal("54.45"): "54,4 m²",
        Decimal("1054.55"): "1054,6 m²",
        Decimal(0): "0,0 m²",
    }
    assert_maps(spark, display.format_one_decimal("x", " m²"), areas, "decimal(10,2)")
    dates = {datetime(2026, 1, 5, 23, 59): "05/01/2026", None: "—"}
    assert_maps(spark, display.format_date("x"), dates, "timestamp_ntz")


def test_extract_first_text_matches_exact_class_names_in_visible_markup(spark):
    pages = {
        '<b class="price-m2">1</b><i class="old price">2<em>3</em></i>': "2 3",
        '<b data-class="price">1</b><b title="a > b" class="price">&amp;lt;</b>': "&lt;",
        '<!-- <b class="price">1</b> --><b class="price">2</b>': "2",
        "<script>x = '<b class=\"price\">1</b>'</script>": None,
        '<img class="price"><b class="price">2</b>': None,
        '<b class="price">never closed': None,
    }
    price = html.extract_first_text(
        html.extract_visible_markup("x"), html.class_selector("price")
    )
    assert_maps(spark, price, pages)


def test_json_parsers_require_exactly_one_valid_value(spark):
    # Synthetic, deliberately malformed JSON strings.
    malformed = [
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        "{",
    ]
    expected = {' {"a": 1}\n': 1} | dict.fromkeys([*malformed, "", None])
    parsed_object = json_values.unwrap_parsed_object(
        json_values.parse_object(F.col("x"), "a int")
    )
    assert_maps(spark, parsed_object["a"], expected)
    parsed_document = json_values.parse_document(F.col("x"))
    assert_maps(spark, json_values.integer_at(parsed_document, "$.a"), expected)
