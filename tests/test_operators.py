"""Test operators against brute-force results on skewed data (a third or more of rows on one key)."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from arpent.functions.parsing import parse_dot_decimal
from arpent.operators.combine import full_outer_join_all
from arpent.operators.evaluation import cached, evaluate_once
from arpent.operators.holdout import holdout_condition
from arpent.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    left_join_bypassing_null_keys,
    look_up,
    filter_new_rows,
    prefilter_by_batch_keys,
    radius_join,
)
from arpent.operators.loading import fingerprint
from arpent.operators.quantiles import (
    Quantile,
    find_quantile_buckets,
    exact_quantiles,
    median,
    summarize,
)
from arpent.operators.ranking import (
    paginate_by_time,
    with_descending_row_number,
    with_new_ids,
)
from arpent.operators.rules import violates_any, count_violations
from arpent.sources.inputs import read_table
from arpent.sources.tables import create_small_df
from tests.support import (
    NO_BROADCAST_SETTINGS,
    SKEW_JOIN_SETTINGS,
    get_test_data_dir,
    get_executed_plan,
    collect_rows,
)

QUANTILES = {"lowest": 0, "q1": 0.25, "median": 0.5, "p95": 0.95, "highest": 1}


@pytest.mark.parametrize("sortable_values", [1, 50_000])
def test_exact_quantiles_match_numpy(spark, sortable_values):
    rng = random.Random(1)
    groups = {
        "hot": [rng.lognormvariate(9, 0.3) for _ in range(3000)] + [8100.0] * 1500,
        "signed": [rng.uniform(-2, 2) for _ in range(200)] + [0.0, -0.0],
        "narrow": [48.85 + rng.random() * 1e-7 for _ in range(101)],
        "far apart": [-1e300, 1e-300],
        "single": [7.0],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_small_df(spark, [*rows, ("no value", None)], "key string, value double")
    quantiles_df = exact_quantiles(df, ["key"], "value", QUANTILES, sortable_values)
    actual = {key: quantiles for key, *quantiles in collect_rows(quantiles_df)}
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            np.quantile(values, list(QUANTILES.values())), rel=1e-14
        )


def test_quantiles_of_repeated_values(spark):
    values = np.repeat([1.0, 2.5, 2.5001, 900.0], [3, 1, 4, 2]).tolist()
    aggregations = {
        name: Quantile("value", fraction) for name, fraction in QUANTILES.items()
    }
    summary_df = summarize(
        create_small_df(spark, zip(values), "value double"), [], **aggregations
    )
    expected = tuple(np.quantile(values, list(QUANTILES.values())))
    assert collect_rows(summary_df) == [pytest.approx(expected, rel=1e-14)]


def test_decimal_median_has_no_rounding_error(spark):
    prices_df = create_small_df(
        spark, [(Decimal("0.10"),), (Decimal("0.20"),)], "price decimal(10,2)"
    )
    assert collect_rows(summarize(prices_df, [], middle=median("price"))) == [(0.15,)]


def test_latitude_quantile_buckets_are_refined_until_small(spark):
    records_df = read_table(spark, get_test_data_dir("sf0.1"), "sale_records")
    latitudes_df = records_df.select(
        parse_dot_decimal(F.col("latitude")).alias("latitude")
    )
    buckets_df = find_quantile_buckets(latitudes_df, [], "latitude", [0.25, 0.5, 0.75])
    assert (
        latitudes_df.count() > 100_000
        and max(collect_rows(buckets_df, "_rows"))[0] < 1_000
    )


@pytest.mark.parametrize("keys", [["owner"], []])
def test_descending_row_number_matches_window_and_splits_hot_key(
    spark, configure, keys
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(30_000).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 2 = 0 THEN NULL ELSE id % 997 END AS owner",
        "TIMESTAMP_NTZ'2026-01-01' + make_dt_interval(0, 0, hash(id) % 2000) AS moment",
    )
    ranked_df = with_descending_row_number(df, keys, "moment", [F.desc("id")])
    window = f"PARTITION BY {', '.join(keys) or 'id < 0'} ORDER BY moment DESC, id DESC"
    expected_df = df.selectExpr("id", f"row_number() OVER ({window})")
    assert dict(collect_rows(ranked_df, "id", "position")) == dict(
        collect_rows(expected_df)
    )
    partition_sizes = Counter(
        pid
        for pid, _ in collect_rows(ranked_df.select(F.spark_partition_id(), "position"))
    )
    assert max(partition_sizes.values()) < 10_000
    assert get_executed_plan(ranked_df).count("Range (") == 2


@pytest.mark.parametrize("newest_first", [True, False])
@pytest.mark.parametrize(
    ("offset", "limit"),
    [(0, 1), (0, 24), (0, 25), (0, 500), (23, 2), (24, 30), (146, 5)],
)
def test_paginate_by_time_matches_full_sort(spark, offset, limit, newest_first):
    timestamps = [datetime(2026, 1, 1) + timedelta(hours=hour) for hour in range(96)]
    rows = list(enumerate([*timestamps, *[timestamps[24]] * 50]))
    df = create_small_df(spark, [*rows, (-1, None)], "id int, at timestamp_ntz")
    page_df = paginate_by_time(df, "at", [F.asc("id")], limit, newest_first, offset)
    expected = [*sorted(rows, key=lambda row: row[1], reverse=newest_first), (-1, None)]
    assert (
        collect_rows(page_df.orderBy("position"), "id", "at")
        == expected[offset : offset + limit]
    )


def test_null_join_keys_are_not_shuffled_to_one_partition(spark, configure):
    configure(NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 8_000, 1, 8).selectExpr("id", "if(id % 4 = 0, id, NULL) AS key")
    joined_df = left_join_bypassing_null_keys(
        df, spark.range(100).selectExpr("id AS key", "1 AS known"), "key"
    )
    partition_sizes = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert (partition_sizes.total(), joined_df.where("known = 1").count()) == (
        8_000,
        25,
    )
    assert max(partition_sizes.values()) <= 1_000


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(1000).selectExpr("id AS key")
    input_dfs = (df, df.repartition(3).sortWithinPartitions(F.desc("key")))
    ids, repartitioned_ids = (
        dict(collect_rows(with_new_ids(input_df, ["key"], after=70)))
        for input_df in input_dfs
    )
    assert ids == repartitioned_ids
    assert len(set(ids.values())) == 1000 and min(ids.values()) == 71


@pytest.mark.parametrize(
    ("size", "share", "held_out"),
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (8, 0.25, 2), (152_431, 0.2, 30_487)],
)
def test_holdout_has_exact_size(spark, size, share, held_out):
    df = spark.range(size)
    assert df.where(holdout_condition(df, "id", share, seed=42)).count() == held_out


def test_holdout_depends_only_on_keys_and_seed(spark):
    df = spark.range(-10_000, 10_000)

    def collect_holdout(input_df, seed=42, **options):
        return set(
            collect_rows(
                df.where(holdout_condition(input_df, "id", 0.2, seed, **options))
            )
        )

    assert collect_holdout(df) == collect_holdout(df.repartition(5), sortable_rows=1)
    assert collect_holdout(df) != collect_holdout(df, seed=7)


def haversine(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("radius", [5, 500])
@pytest.mark.parametrize("broadcast", [True, False])
def test_radius_join_matches_brute_force(spark, configure, broadcast, radius):
    if not broadcast:
        configure({BROADCAST_LIMIT_SETTING: "0"})
    rng = random.Random(2)

    def generate_points() -> list[tuple[int, float, float]]:
        points = [(48.86, 2.35)] * 60
        for _ in range(30):
            lat_offset, lon_offset = (
                rng.uniform(-2e-5, 2e-5) * radius for _ in range(2)
            )
            points += [
                (48.86 + lat_offset, 2.35 + lon_offset),
                (lat_offset, lon_offset),
            ]
            points += [(lat_offset, math.copysign(180, lon_offset) - lon_offset)]
            points += [(90 - abs(lat_offset), rng.uniform(-180, 180))]
        return [(point_id, *point) for point_id, point in enumerate(points)]

    points = generate_points()
    places = generate_points()
    invalid_points = [(-1, None, 2.35), (-2, 48.86, 362.35), (-3, math.nan, 2.35)]
    pairs_df = radius_join(
        create_small_df(
            spark,
            points + invalid_points,
            "point int, latitude double, longitude double",
        ),
        create_small_df(
            spark,
            places + invalid_points,
            "place int, latitude double, longitude double",
        ),
        radius,
        point_key="point",
    )
    distances = {
        (point[0], place[0]): haversine(point[1:], place[1:])
        for point in points
        for place in places
    }
    actual = sorted(collect_rows(pairs_df, "point", "place", "distance"))
    assert [row[:2] for row in actual] == [
        pair for pair, distance in distances.items() if distance <= radius
    ]
    expected = [distances[row[:2]] for row in actual]
    assert [row[2] for row in actual] == pytest.approx(expected, abs=1e-6)
    assert ("BroadcastHashJoin" in get_executed_plan(pairs_df)) == broadcast


def test_look_up_avoids_shuffle_when_table_can_be_broadcast(spark):
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    joined_df = look_up(df, df.where("key > 0").groupBy("key").count(), ["key"])
    assert "hashpartitioning" not in get_executed_plan(joined_df)
    assert Counter(count for (count,) in collect_rows(joined_df, "count")) == {
        33: 66,
        None: 34,
    }


def test_look_up_uses_skew_join_when_table_is_too_large_to_broadcast(spark, configure):
    configure(NO_BROADCAST_SETTINGS | SKEW_JOIN_SETTINGS)
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    joined_df = look_up(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert Counter(count for (count,) in collect_rows(joined_df, "count")) == {
        15_001: 15_001,
        1: 14_999,
    }


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["small", "large"]
)
def test_filter_new_rows_handles_hash_collisions(spark, configure, settings):
    configure(settings)
    # The hash function skips nulls, so (1, null) and (null, 1) collide.
    batch_df = create_small_df(
        spark, [(1, None), (None, 1), (None, None), (5, 5), (5, 6)], "a int, b int"
    )
    existing_df = create_small_df(
        spark, [(1, None), (None, None), (5, 5), (7, 7)], "a int, b int"
    )
    assert set(collect_rows(filter_new_rows(batch_df, existing_df, ["a", "b"]))) == {
        (None, 1),
        (5, 6),
    }
    assert prefilter_by_batch_keys(existing_df, batch_df, ["a", "b"]).count() == 3


def test_null_values_do_not_violate_rules(spark):
    df = create_small_df(spark, [(1, None), (2, 5), (3, 50)], "id bigint, size int")
    rules = {"it's large": "size > 10", "not tiny": "size > 1"}
    assert collect_rows(df.where(~violates_any(rules)), "id") == [(1,)]
    expected = [(1, "it's large", 3, 1, 3, 1), (2, "not tiny", 3, 2, 2, 1)]
    assert collect_rows(count_violations(df, rules)) == expected


def test_full_outer_join_all_keeps_unmatched_and_null_keys(spark):
    left_df = create_small_df(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = create_small_df(spark, [(None, 3), ("b", 4)], "key string, y int")
    expected = {(None, 1, 3), ("a", 2, None), ("b", None, 4)}
    assert (
        set(collect_rows(full_outer_join_all(["key"], left_df, right_df))) == expected
    )


def test_fingerprint_depends_only_on_content(spark):
    def fingerprint_rows(*rows) -> str:
        return fingerprint(create_small_df(spark, rows, "a string, b string"))

    assert fingerprint_rows(("x", None), ("y", "z")) == fingerprint_rows(
        ("y", "z"), ("x", None)
    )
    assert (
        len(
            {
                fingerprint_rows(),
                fingerprint_rows(("x", None)),
                fingerprint_rows((None, "x")),
                fingerprint_rows(("x", None), ("x", None)),
            }
        )
        == 4
    )


def test_evaluate_once_prevents_filter_from_duplicating_expression(spark):
    hashed_df = spark.range(5).selectExpr("sha1(string(id)) AS digest")
    assert (
        get_executed_plan(evaluate_once(hashed_df).where("digest > '3'")).count("sha1(")
        == 1
    )


def test_cached_coalesces_small_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "500"})
    with cached(spark.range(1000).selectExpr("id % 700").distinct()) as df:
        assert len(set(collect_rows(df.select(F.spark_partition_id())))) == 1
