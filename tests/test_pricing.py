"""Tests for training data preparation and price model training, release and scoring."""

import csv
import math

import numpy as np
import pytest

from arpent.errors import MissingInputError
from arpent.plans.accounts import day_batch, registration
from arpent.plans.accounts.jobs import app_requests_apply
from arpent.plans.pricing import (
    encoding,
    jobs,
    model,
    release,
    scoring,
    service,
    training_data,
)
from arpent.plans.pricing.model import PriceModel
from arpent.sources.inputs import read_table
from arpent.sources.tables import create_small_df
from arpent.streaming.jobs import stream_price_history_append
from tests.awkward import (
    make_account,
    candidate,
    flat_sale,
    make_name_change,
    add_sequential_ids,
    prediction,
    published_advert,
    make_request,
    sale_record,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_same_rows,
    read_csv_records,
    get_test_data_dir,
    deliver,
    make_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def sales(spark):
    """Return the sample sales, excluding the 20th district."""
    return read_table(spark, get_test_data_dir("sf0.001"), "flat_sales").where(
        "arrondissement != 20"
    )


def train_small_model(sales) -> PriceModel:
    """Train a three-tree model, which is sufficient for testing downstream code."""
    split_df = training_data.split_sales(sales)
    return PriceModel.train(
        "small", model.boosted_trees(3), split_df, model.get_training_examples(split_df)
    )


@pytest.fixture(scope="module")
def small_model(sales) -> PriceModel:
    return train_small_model(sales)


def with_metrics(price_model: PriceModel, **metrics) -> PriceModel:
    return PriceModel(price_model.pipeline, price_model.metrics | metrics)


def test_quality_gate_passes_only_for_complete_data(spark):
    rows = add_sequential_ids(
        "id", [flat_sale(arrondissement=district) for district in range(1, 21)]
    )
    complete_df = make_df(spark, "flat_sales", rows)
    assert (
        collect_rows(training_data.check_training_data(complete_df, 20), "gate_open")
        == [(True,)] * 5
    )
    checks_df = training_data.check_training_data(
        complete_df.drop("valeur_fonciere"), 21
    )
    assert collect_rows(checks_df, "observed", "passed") == [
        (20, False),
        (1, False),
        (20, False),
        (0, True),
        (0, True),
    ]


def test_split_has_exact_size_and_is_balanced_across_districts_and_years(spark):
    data_dir = get_test_data_dir("sf0.1")
    years_df = read_table(spark, data_dir, "flat_sales").select("id", "annee_vente")
    split_pdf = (
        jobs.training_split(spark, data_dir).join(years_df, "id").toArrow().to_pandas()
    )
    is_test = split_pdf["split"] == "test"
    assert is_test.sum() == math.ceil(len(split_pdf) / 5)
    for column in ("arrondissement", "annee_vente"):
        assert is_test.groupby(split_pdf[column]).mean().between(0.14, 0.26).all()


def test_encoded_table_and_correlations_are_written_as_csv(
    spark, data_dir, store_dir, published
):
    rows = [
        flat_sale(arrondissement=21, prix_m2=1),
        flat_sale(arrondissement=3, prix_m2=5),
    ]
    deliver(data_dir, "flat_sales", add_sequential_ids("id", rows))
    jobs.sales_feature_table(spark, data_dir, store_dir=store_dir)
    jobs.sales_correlation_matrix(spark, data_dir, store_dir=store_dir)
    feature_names = [*encoding.SCALED_NAMES, "arrondissement_3", "arrondissement_21"]
    first_row, _ = read_csv_records(published().folders(jobs.ENCODED_SALES)[0])
    assert (
        list(first_row) == ["id", *feature_names]
        and first_row["arrondissement_21"] == "1"
    )
    matrix = list(
        csv.DictReader(published().read_text(jobs.CORRELATION_MATRIX).splitlines())
    )
    assert [row["feature"] for row in matrix] == feature_names
    assert (matrix[1]["arrondissement_21"], matrix[1]["latitude_norm"]) == ("-1.0", "")


def test_model_learns_known_price_function_from_usable_sales_only(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(service, "boosted_trees", lambda: model.boosted_trees(3))
    unit_prices = {1: 14_000, 7: 16_000, 19: 8_000}
    usable_sales = [
        flat_sale(
            surface_reelle_bati=area,
            arrondissement=district,
            valeur_fonciere=area * price,
        )
        for district, price in unit_prices.items()
        for area in [*range(20, 120), *[50] * 51]
    ]
    unusable_sales = [
        flat_sale(**{column: 0}) for column in training_data.MODEL_COLUMNS
    ]
    unusable_sales.append(flat_sale(arrondissement=21))
    deliver(
        data_dir, "flat_sales", add_sequential_ids("id", usable_sales + unusable_sales)
    )

    scored_pdf = jobs.price_model_train(spark, data_dir).toArrow().to_pandas()
    assert sorted(scored_pdf.id) == list(range(1, len(usable_sales) + 1))
    split_by_id = dict(
        collect_rows(jobs.training_split(spark, data_dir), "id", "split")
    )
    assert dict(zip(scored_pdf.id, scored_pdf["split"], strict=True)) == split_by_id
    test_pdf = scored_pdf[scored_pdf["split"] == "test"]
    mse = ((test_pdf.prix_estime - test_pdf.valeur_fonciere) ** 2).mean()
    r2 = 1 - mse / test_pdf.valeur_fonciere.var(ddof=0)
    assert len(test_pdf) == 91 and r2 > 0.9
    assert scored_pdf.r2_score.unique() == pytest.approx([r2], abs=1e-4)


@pytest.mark.parametrize("learner", [model.boosted_trees, model.random_forest])
def test_model_beats_unit_price_baseline_with_low_cardinality_features(spark, learner):
    sales_df = spark.range(6_000).selectExpr(
        "id",
        "20D + id % 10 * 15 AS surface_reelle_bati",
        "2 AS nombre_pieces_principales",
        "CAST(1 + id % 3 AS int) AS arrondissement",
        "surface_reelle_bati * (6000 + 3000 * arrondissement + hash(id) % 300) AS valeur_fonciere",
    )
    split_df = training_data.split_sales(sales_df)
    examples_df = model.get_training_examples(split_df)
    baseline_mae_df = split_df.selectExpr(
        "avg(abs(valeur_fonciere - 12000 * surface_reelle_bati))"
    )
    price_model = PriceModel.train("few kinds", learner(5), split_df, examples_df)
    assert price_model.typical_error < baseline_mae_df.first()[0] / 4
    assert examples_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_refresh_promotes_model_only_when_data_and_r2_checks_pass(
    spark, data_dir, store_dir, published, monkeypatch
):
    monkeypatch.setattr(service, "boosted_trees", lambda: model.boosted_trees(2))

    def run_refresh(**options) -> dict:
        result_df = jobs.sales_model_refresh(
            spark, data_dir, store_dir=store_dir, **options
        )
        return result_df.first().asDict()

    deliver(data_dir, "sale_records", [sale_record()] * 2)
    failed_checks = ["all_districts", "enough_rows"]
    assert [*run_refresh().values()] == [
        2,
        1,
        failed_checks,
        1,
        0,
        1,
        None,
        None,
        None,
        "data_refused",
    ]
    records = [
        sale_record(
            code_postal=str(75_000 + district),
            surface_reelle_bati=str(area),
            valeur_fonciere=str(10_000 * area),
        )
        for district in range(1, 21)
        for area in range(21, 121, 10)
    ]
    deliver(data_dir, "sale_records", records)
    assert run_refresh(continue_on_error=False)["lignes_total"] is None
    assert not published().has(release.CANDIDATE_MODEL)
    for options, decision in (
        ({}, "data_refused"),
        ({"minimum_rows": 201, "minimum_r2": 1.1}, "model_refused"),
        ({"minimum_rows": 201}, "accepted"),
    ):
        result = run_refresh(**options)
        assert (result["lignes_test"], result["decision"]) == (41, decision)
        assert result["r2_score"] > 0.99 and published().has(release.CANDIDATE_MODEL)
        assert published().has(release.PRICE_MODEL) == (decision == "accepted")


def test_one_hot_encoding_handles_high_cardinality_districts(spark):
    rows = add_sequential_ids(
        "id", [flat_sale(arrondissement=district) for district in range(1_001)]
    )
    encoded_df = encoding.encode(make_df(spark, "flat_sales", rows))
    assert len(encoded_df.columns) == 1 + len(encoding.SCALED_NAMES) + 1_001


def test_regression_metrics_match_known_values(spark):
    def compute_metrics(*pairs):
        predictions_df = create_small_df(
            spark, pairs, "valeur_fonciere double, prix_estime double"
        )
        return collect_rows(model.compute_regression_metrics(predictions_df))

    assert compute_metrics((100, 110), (200, 170), (300, 300)) == [
        (3, 0.95, 13.33, 18.26)
    ]
    assert compute_metrics((100, 110)) == [(1, None, 10.0, 10.0)]


def test_training_examples_match_train_split(sales):
    split_df = training_data.split_sales(sales)
    actual_df = model.get_training_examples(split_df).selectExpr(
        "count(*)", "sum(valeur_fonciere)"
    )
    expected_df = split_df.where("split = 'train'").selectExpr(
        "count(*)", "sum(valeur_fonciere)"
    )
    assert collect_rows(actual_df)[0] == pytest.approx(
        collect_rows(expected_df)[0], rel=1e-12
    )
    with pytest.raises(MissingInputError):
        model.get_training_examples(split_df.limit(0))


def test_retrained_and_reloaded_models_give_identical_predictions(
    spark, sales, small_model, published
):
    service.promote_model(small_model, published())
    reloaded = PriceModel.load(published(), release.PRICE_MODEL)
    retrained = train_small_model(sales.repartition(5))
    unseen_district_sales = [
        flat_sale(arrondissement=district) for district in (20, 99)
    ]
    flats_df = sales.unionByName(make_df(spark, "flat_sales", unseen_district_sales))
    expected = collect_rows(small_model.estimate(flats_df), model.ESTIMATE)
    assert np.isfinite(expected).all()
    for price_model in (reloaded, retrained):
        assert collect_rows(price_model.estimate(flats_df), model.ESTIMATE) == expected
        assert (
            price_model.metrics == small_model.metrics
            and len(price_model.metrics) == 12
        )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["small", "large"]
)
def test_scoring_distinct_features_matches_per_row_scoring(
    sales, small_model, configure, settings
):
    configure(settings)
    expected_df = small_model.pipeline.transform(
        training_data.filter_usable_sales(sales)
    )
    actual_df = small_model.estimate(training_data.filter_usable_sales(sales))
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


def test_scoring_requires_saved_model_with_valid_mae(spark, store_dir, published):
    with pytest.raises(MissingInputError, match="price_model"):
        jobs.price_requests_score(
            spark, get_test_data_dir("sf0.001"), store_dir=store_dir
        )
    for invalid_mae in (None, -1, "12", math.nan):
        with published().transaction() as txn:
            txn.write_json(
                model.get_metrics_filename(release.PRICE_MODEL),
                {"mae_euros": invalid_mae},
            )
        with pytest.raises(MissingInputError, match="mae_euros"):
            jobs.price_requests_score(
                spark, get_test_data_dir("sf0.001"), store_dir=store_dir
            )


@pytest.mark.parametrize(
    ("r2", "accepted"), [(0.8, True), (0.7999, False), (None, False)]
)
def test_model_release_requires_minimum_r2(small_model, published, r2, accepted):
    report = release.deliver(with_metrics(small_model, r2_score=r2), published())
    assert report["decision"] == ("accepted" if accepted else "refused")
    metrics_filename = model.get_metrics_filename(release.PRICE_MODEL)
    outputs = (release.PRICE_MODEL, metrics_filename, release.DELIVERY_REPORT)
    assert [published().has(name) for name in outputs] == [accepted] * 3


def test_scoring_returns_price_ranges_and_rejects_invalid_requests(
    spark, small_model, data_dir, store_dir, published
):
    service.promote_model(with_metrics(small_model, mae_euros=400_000), published())
    requests = [
        make_request("predict", surface=area, nombre_pieces=3, arrondissement=11)
        for area in (9, 150, 5)
    ]
    deliver(data_dir, "app_requests", add_sequential_ids("request_id", requests) * 2)
    small, large = sorted(
        jobs.price_requests_score(spark, data_dir, store_dir=store_dir).collect()
    )
    assert small.prix_min_indicatif == 0
    assert large.prix_min_indicatif == pytest.approx(
        large.prix_estime - 400_000, abs=0.011
    )
    assert large.prix_max_indicatif == pytest.approx(
        large.prix_estime + 400_000, abs=0.011
    )
    rejected_df = published().read(jobs.REJECTED_REQUESTS)
    assert collect_rows(rejected_df, "request_id", "errors") == [(3, ["surface"])]


def test_price_range_bounds_are_inclusive(spark, small_model):
    def score(*listings):
        listings_df = make_df(
            spark, "published_listings", add_sequential_ids("id", listings)
        )
        return scoring.score_listings(
            listings_df, with_metrics(small_model, mae_euros=1000.1)
        )

    unsupported_listings = [
        published_advert(type="Maison"),
        published_advert(localisation="75116"),
    ]
    ((estimate,),) = collect_rows(
        score(published_advert(), *unsupported_listings), model.ESTIMATE
    )
    offsets = (-1000.11, -1000.1, 1000.1, 1000.11)
    scored_df = score(
        *(published_advert(prix=f"{estimate + offset:.2f}") for offset in offsets)
    )
    assert collect_rows(scored_df, "verdict") == [
        ("below",),
        ("within",),
        ("within",),
        ("above",),
    ]


def test_stream_appends_requests_to_history_exactly_once(
    spark, small_model, data_dir, store_dir, published
):
    service.promote_model(small_model, published())
    deliver(data_dir, "accounts", [make_account(1), make_account(2, is_active=False)])
    deliver(data_dir, "prediction_history", [prediction(1, id=50)])

    def make_predict_request(
        request_id: int,
        user_id: int | None = 1,
        surface: float = 40.126,
        minute: int = 0,
    ):
        features = {"surface": surface, "nombre_pieces": 2, "arrondissement": 11}
        return make_request(
            "predict", user_id, minute, request_id=request_id, **features
        )

    def run_stream(*requests):
        deliver(data_dir, "app_requests", requests)
        recorded_df = stream_price_history_append(spark, data_dir, store_dir=store_dir)
        return sorted(collect_rows(recorded_df, "request_id", "surface"))

    rejected = [
        make_predict_request(2, user_id=2),
        make_predict_request(3, user_id=None),
        make_predict_request(4, surface=1.0),
    ]
    assert run_stream(make_predict_request(1), make_predict_request(1), *rejected) == [
        (1, 40.13)
    ]
    assert run_stream(
        make_predict_request(1), make_predict_request(5, minute=-99_999)
    ) == [(1, 40.13), (5, 40.13)]
    ids = [
        row_id
        for (row_id,) in collect_rows(published().read("prediction_history"), "id")
    ]
    assert len(set(ids)) == len(ids) == 3 and min(ids) == 50


def test_daily_request_batch_is_ordered_atomic_and_idempotent(
    spark, small_model, data_dir, store_dir, published, monkeypatch
):
    # The accounts and requests are synthetic.
    service.promote_model(small_model, published())
    features = {"surface": 40.0, "nombre_pieces": 2, "arrondissement": 11}
    requests = [
        make_request("register", email="USER3@mail.example"),
        make_request("delete_account", 1, target_user_id=3),
        make_request("delete_account", 2, target_user_id=4),
        make_request("set_role", 1, target_user_id=2, role="user"),
        make_request("predict", 3, **features),
        make_request("predict", 4, **features),
        make_request("geocode", 4, adresse="1 rue", candidates=[candidate()]),
        make_request("delete_prediction", 4, prediction_id=900),
        make_request("dance", 4),
    ]
    tables = {
        "accounts": [
            make_account(1, "admin"),
            make_account(2, "admin"),
            make_account(3),
            make_account(4),
        ],
        "prediction_history": [prediction(4, id=900), prediction(700, id=1)],
        "address_history": [],
        "app_requests": add_sequential_ids("request_id", requests) * 2,
        "profile_requests": add_sequential_ids(
            "request_id", [make_name_change(4, ["last_name"], None, "New")]
        ),
    }
    for name, rows in tables.items():
        deliver(data_dir, name, rows)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(registration, "register", lambda *_: 1 / 0)
        app_requests_apply(spark, data_dir, store_dir=store_dir)
    assert not published().has("accounts")
    for expected_count in (10, 0):
        accounts_df = app_requests_apply(spark, data_dir, store_dir=store_dir)
        assert sorted(collect_rows(accounts_df.drop("first_name", "is_active"))) == [
            ("registered", 1, "user3@mail.example", None, "user", 0, 0),
            ("stored", 1, "user1@mail.example", None, "admin", 0, 0),
            ("stored", 2, "user2@mail.example", None, "user", 0, 0),
            ("stored", 4, "user4@mail.example", "New", "user", 1, 1),
        ]
        assert (
            sum(entry["count"] for entry in published().read_json(day_batch.REPORT))
            == expected_count
        )
    assert max(collect_rows(published().read("prediction_history"), "id")) > (900,)
    assert max(collect_rows(published().read("accounts"), "id")) > (700,)
