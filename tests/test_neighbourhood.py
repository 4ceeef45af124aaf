"""Tests for shop scores, address history, surroundings reports and their text summaries."""

import json

import pytest
from pyspark.sql import functions as F

from arpent.plans.neighbourhood import jobs, proximity, shops
from tests.awkward import (
    TABLES,
    make_account,
    address,
    candidate,
    document,
    add_sequential_ids,
    make_request,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    get_test_data_dir,
    deliver,
    get_executed_plan,
    make_df,
    local_path,
    collect_rows,
)


def make_census_record(district: int, **counts) -> dict:
    return {
        "departement_commune": 75100 + district,
        "population_2010": 10_000,
        **counts,
    }


def test_shop_scores_rank_ties_equally_round_half_up_and_filter_after_scoring(
    spark, data_dir
):
    records = [
        make_census_record(1, supermarche=10, superette=100, fleuriste=50),
        make_census_record(2, superette=50, fleuriste=50),
    ]
    deliver(
        data_dir,
        "open_data_files",
        add_sequential_ids("file_id", [document("shop_census", records)]),
    )
    expected = [
        (1, "open_data", 10.0, 7.0, 10.0, 9.0),
        (2, "open_data", 4.0, 7.0, 4.0, 5.1),
    ]
    assert sorted(collect_rows(jobs.district_shop_scores(spark, data_dir))) == expected
    assert (
        collect_rows(jobs.district_shop_scores(spark, data_dir, district=2))
        == expected[1:]
    )


@pytest.mark.parametrize(
    ("usable", "expected"),
    [
        (["snapshot_local", "cache_local", "open_data"], [("open_data", 10.0)]),
        (["snapshot_local", "cache_local"], [("cache_local", 10.0)]),
        (["snapshot_local"], [("snapshot_local", 10.0)]),
        (["elsewhere"], []),
    ],
)
def test_uses_highest_priority_source_with_records(spark, usable, expected):
    documents = [
        document("shop_census", "{", origin) for origin in ("open_data", "cache_local")
    ]
    documents += [
        document("shop_census", [make_census_record(1)], origin) for origin in usable
    ]
    files_df = make_df(
        spark, "open_data_files", add_sequential_ids("file_id", documents)
    )
    scores_df = shops.compute_shop_scores(shops.compute_shop_indicators(files_df))
    assert collect_rows(scores_df, "source_donnees", "score_arrondissement") == expected


def look_up(request_id: int, user_id: int | None = 1, **overrides) -> dict:
    candidates = [candidate(**overrides)]
    return make_request(
        "geocode",
        user_id,
        request_id=request_id,
        adresse="1 rue",
        candidates=candidates,
    )


def test_geocode_records_address_once_per_request(
    spark, data_dir, store_dir, published
):
    deliver(data_dir, "accounts", [make_account(1)])
    deliver(data_dir, "address_history", [address(1, id=5, address="stored")])

    def geocode_and_read_history(*requests):
        deliver(data_dir, "app_requests", requests)
        jobs.address_geocode(spark, data_dir, store_dir=store_dir)
        return dict(collect_rows(published().read("address_history"), "id", "address"))

    first = geocode_and_read_history(
        look_up(1, label="A"), look_up(1, label="A"), look_up(2, user_id=None)
    )
    assert sorted(first.values()) == ["A", "stored"] and min(first) == 5
    second = geocode_and_read_history(look_up(1, label="A"), look_up(3, label="A"))
    assert (
        sorted(second.values()) == ["A", "A", "stored"]
        and first.items() < second.items()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.address_nearby_places,
        jobs.address_nearby_totals,
        jobs.address_surroundings_report,
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, configure, job):
    configure(NO_BROADCAST_SETTINGS)
    data_dir = get_test_data_dir("sf0.001")
    assert_matches_sql(job(spark, data_dir), job.__name__, data_dir)


@pytest.mark.parametrize(
    "job", [jobs.address_nearby_totals, jobs.address_surroundings_report]
)
def test_radius_join_runs_in_parallel_without_shuffling_pairs(spark, monkeypatch, job):
    original_look_up = proximity.look_up
    lookup_dfs = []

    def spy_look_up(addresses_df, lookup_df, keys):
        lookup_dfs.append(lookup_df)
        return original_look_up(addresses_df, lookup_df, keys)

    monkeypatch.setattr(proximity, "look_up", spy_look_up)
    job(spark, get_test_data_dir("sf0.01"))
    post_join_plan, join_node, _ = get_executed_plan(lookup_dfs[0]).partition(
        "BroadcastHashJoin"
    )
    assert join_node and "Exchange" not in post_join_plan
    assert len(set(collect_rows(lookup_dfs[0].select(F.spark_partition_id())))) >= 8


@pytest.fixture
def three_addresses(data_dir) -> str:
    """Write three geocode requests: with nearby places, with none, and with a null latitude."""
    for name in ("map_elements", "open_data_files"):
        deliver(data_dir, name, TABLES[name])
    requests = [look_up(1), look_up(2, lat=40.0, label=None), look_up(3, lat=None)]
    deliver(data_dir, "app_requests", requests)
    return data_dir


def test_report_writes_json_document_per_request_without_coordinates(
    spark, three_addresses, store_dir, published
):
    jobs.address_surroundings_report(spark, three_addresses, store_dir=store_dir)
    part_files = local_path(published().folders(jobs.SURROUNDINGS)[0]).glob("*.json")
    text = "".join(path.read_text(encoding="utf-8") for path in part_files)
    documents = {doc["request_id"]: doc for doc in map(json.loads, text.splitlines())}
    assert documents.keys() == {1, 2, 3} and "latitude" not in text
    assert documents[1]["rayon_metres"] == 500
    assert documents[1]["totaux"] == {
        "transports": 2,
        "commerces": 9,
        "education": 1,
        "sante": 1,
    }
    assert len(documents[1]["commerces_les_plus_proches"]) == 5
    assert documents[2]["commerces_les_plus_proches"] == []


def test_summary_text_includes_only_report_data(spark, three_addresses):
    summaries = dict(
        collect_rows(
            jobs.address_summary_text(spark, three_addresses), "request_id", "texte"
        )
    )
    assert summaries == {
        1: "Dans un rayon de 500 m autour du 1 Rue des Essais 75004 Paris, on recense 2 arrêts de "
        "transport en commun ; le plus proche, Arrêt sans nom (Transport), est à 38 m. "
        "Ce périmètre compte 9 commerces, un établissement d'enseignement et un service de santé. "
        "Au plus près : Fournil (commerce, 133 m), B (établissement d'enseignement, 133 m) et "
        "O (service de santé, 133 m).",
        2: "Dans un rayon de 500 m autour de cette adresse, aucun arrêt de transport en commun "
        "n'est recensé. Aucun commerce, établissement d'enseignement ou service de santé n'y est "
        "recensé.",
        3: "La position de cette adresse est inconnue : ses alentours ne peuvent pas être décrits.",
    }
