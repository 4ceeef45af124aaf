"""Accuracy tests for the full-size models on held-out sales."""

import csv
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from arpent.catalogue import Job
from arpent.plans.pricing import jobs, model, release
from arpent.session import run_concurrently
from arpent.sources.store import Store
from arpent.sources.workspace import stage
from arpent.streaming.jobs import stream_price_history_append
from tests.support import get_test_data_dir, collect_rows, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def stores(tmp_path_factory) -> dict[Job, str]:
    """Create a separate store directory for each training job."""
    training_jobs = (jobs.price_model_compare, jobs.price_model_train)
    return {job: str(tmp_path_factory.mktemp(job.__name__)) for job in training_jobs}


@pytest.fixture(scope="module")
def trained(spark, stores) -> dict[Job, DataFrame]:
    """Return each training job's result. Jobs run concurrently as they mostly wait on small tasks."""
    runs = (
        partial(job, spark, get_test_data_dir("sf0.01"), store_dir=stores[job])
        for job in stores
    )
    return dict(zip(stores, run_concurrently(spark, *runs), strict=True))


def test_both_models_beat_mean_unit_price_baseline(spark, stores, trained):
    data_dir = get_test_data_dir("sf0.01")
    split = jobs.training_split(spark, data_dir).toArrow().to_pandas()
    train = split[split["split"] == "train"]
    test = split[split["split"] == "test"]
    mean_unit_price = (train.valeur_fonciere / train.surface_reelle_bati).mean()
    baseline = test.surface_reelle_bati * mean_unit_price
    baseline_mae = (baseline - test.valeur_fonciere).abs().mean()

    leaderboard_df = trained[jobs.price_model_compare]
    store = Store(spark, stores[jobs.price_model_compare])
    best, runner_up = leaderboard_df.collect()
    assert best.best and not runner_up.best and best.rmse_euros <= runner_up.rmse_euros
    for entry in (best, runner_up):
        assert (entry.lignes_train, entry.lignes_test) == (len(train), len(test))
        assert entry.mae_euros < baseline_mae and entry.mae_euros <= entry.rmse_euros
    csv_rows = csv.DictReader(store.read_text(release.LEADERBOARD).splitlines())
    assert [(row["modele"],) for row in csv_rows] == collect_rows(
        leaderboard_df, "modele"
    )
    assert store.read_json(release.COMPARISON_REPORT)["meilleur_modele"] == best.modele


def test_predictions_are_close_to_district_median_prices(spark, stores, trained):
    data_dir = get_test_data_dir("sf0.01")
    store_dir = stores[jobs.price_model_train]

    def run_job(job) -> pd.DataFrame:
        return job(spark, data_dir, store_dir=store_dir).toArrow().to_pandas()

    test_pdf = (
        trained[jobs.price_model_train].toArrow().to_pandas().query("split == 'test'")
    )
    mae = (test_pdf.prix_estime - test_pdf.valeur_fonciere).abs().mean()
    assert test_pdf.mae_euros.unique() == pytest.approx([mae], abs=0.01)

    medians_sql = (
        "SELECT arrondissement, median(prix_m2::DOUBLE) FROM flat_sales GROUP BY ALL"
    )
    medians = dict(collect_rows(run_sql(medians_sql, data_dir)))
    areas = run_sql(
        "SELECT id, surface::DOUBLE AS surface FROM published_listings", data_dir
    )
    for scored_pdf in (
        run_job(jobs.price_requests_score),
        run_job(jobs.listings_model_valuation).merge(areas.to_pandas()),
        run_job(stream_price_history_append).rename(
            columns={"predicted_price": "prix_estime"}
        ),
    ):
        reference_prices = scored_pdf.surface * scored_pdf.arrondissement.map(medians)
        assert (
            (scored_pdf.prix_estime / reference_prices - 1).abs() <= 0.08
        ).mean() >= 0.5


def test_max_forest_depth_does_not_improve_rmse(spark):
    split_df = stage(jobs.training_split(spark, get_test_data_dir("sf0.01")))
    examples_df = model.get_training_examples(split_df)
    default_model, max_depth_model = (
        model.PriceModel.train(
            "forest", model.random_forest(10, depth), split_df, examples_df
        )
        for depth in (model.FOREST_DEPTH, 30)
    )
    assert default_model.metrics["rmse_euros"] <= max_depth_model.metrics["rmse_euros"]
