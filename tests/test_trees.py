"""Tests for tree learners trained on aggregates per cell (combination of feature bins)."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from arpent.operators.tree_nodes import BINS, TreeParams, grow_tree, predict_tree
from arpent.operators.trees import bin_edges, aggregate_tree_samples, fit_bins
from arpent.plans.pricing import model
from arpent.plans.pricing.training_data import AREA, PRICE, ROOMS
from tests.support import NO_BROADCAST_SETTINGS, count_spark_jobs, collect_rows


@pytest.fixture(scope="module")
def sales(spark):
    """Return synthetic sales whose price is not monotonic in the district number."""
    return spark.range(0, 4_000, 1, 2).selectExpr(
        "id",
        f"20D + pmod(hash(id, 1), 25) * 4 AS {AREA}",
        f"1 + pmod(hash(id, 2), 4) AS {ROOMS}",
        "1 + pmod(hash(id, 3), 7) AS arrondissement",
        f"""{AREA} * (8000 + arrondissement * 3 % 7 * 900 + hash(id, 4) % 500) + 9000 * {ROOMS}
        AS {PRICE}""",
    )


def test_boosting_without_subsampling_matches_mllib_predictions(sales):
    learner = model.boosted_trees(8)
    learner.row_share = 1.0
    predictions_df = model.fit(learner, sales).transform(sales)
    assembler = VectorAssembler(
        inputCols=[AREA, ROOMS, "district_index"], outputCol="features"
    )
    features_df = assembler.transform(predictions_df).localCheckpoint()
    mllib_gbt = GBTRegressor(
        labelCol=PRICE, maxIter=8, maxDepth=5, stepSize=0.05, maxBins=BINS
    )
    comparison_df = (
        mllib_gbt.fit(features_df)
        .transform(features_df)
        .select(model.ESTIMATE, "prediction")
    )
    actual, expected = zip(*comparison_df.collect(), strict=True)
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    ("small", "large"),
    [
        (model.boosted_trees(2), model.boosted_trees(20)),
        (model.random_forest(2, depth=1), model.random_forest(20)),
    ],
    ids=["boosting", "forest"],
)
def test_spark_job_count_does_not_scale_with_tree_count_or_depth(
    spark, sales, small, large
):
    baseline_job_count = count_spark_jobs(spark, lambda: model.fit(small, sales))
    assert (
        0
        < count_spark_jobs(spark, lambda: model.fit(large, sales))
        <= baseline_job_count + 2
    )


@pytest.mark.parametrize(
    ("chances", "mean", "variance"),
    [
        ([0.1, 0.9], 0.9, 0.09),
        ([1 / math.e / math.factorial(n) for n in range(18)], 1, 1),
    ],
    ids=["sample", "bootstrap"],
)
def test_identical_rows_are_sampled_independently_per_tree(
    spark, chances, mean, variance
):
    df = spark.range(30_000).selectExpr("id", "7 AS bin", "12.34D AS price")
    totals = (
        aggregate_tree_samples(df, ["bin"], "price", 400, chances, 1)
        .toArrow()
        .to_pandas()
    )
    assert sorted(totals.tree) == list(range(400))
    assert (totals.cents == totals.rows * 1234).all()
    assert totals.rows.mean() == pytest.approx(30_000 * mean, rel=0.002)
    assert totals.rows.var() == pytest.approx(30_000 * variance, rel=0.25)


def test_aggregates_are_bounded_and_cover_all_rows_when_values_are_unique(spark):
    df = spark.range(50_000).selectExpr("id", "9 + id / 171D AS area", "1D AS price")
    binned_df = fit_bins(df, ["area"], ["bin"]).transform(df)
    totals = (
        aggregate_tree_samples(binned_df, ["bin"], "price", 1, [0, 1], 1)
        .toArrow()
        .to_pandas()
    )
    assert sorted(totals.cell) == list(range(BINS))
    assert totals.rows.sum() == 50_000 and totals.rows.max() < 1.5 * 50_000 / BINS


def test_skewed_values_do_not_reduce_bin_count(spark):
    df = spark.range(50_000).selectExpr("if(id < 400, id + 1, 30) AS area")
    assert len(set(bin_edges(df, "area"))) == BINS + 1


def test_min_leaf_size_is_measured_in_rows():
    cells = np.arange(2)
    params = TreeParams((False,), depth=3, rows_per_leaf=2)

    def fit_predict(*row_counts: int) -> list[float]:
        return predict_tree(
            grow_tree(
                cells,
                np.array(row_counts),
                np.multiply(row_counts, (10, 50)),
                params,
                1,
            ),
            cells,
        )

    assert list(fit_predict(3, 2)) == [10, 50]
    assert list(fit_predict(3, 1)) == [20, 20]


@pytest.mark.parametrize("learner", [model.boosted_trees, model.random_forest])
def test_model_trained_on_single_sale_predicts_its_price(sales, learner):
    single_sale_df = sales.where("id = 0")
    ((price, estimate),) = collect_rows(
        model.fit(learner(), single_sale_df).transform(single_sale_df),
        PRICE,
        model.ESTIMATE,
    )
    assert estimate == pytest.approx(price)


@pytest.mark.parametrize("learner", [model.boosted_trees, model.random_forest])
def test_trees_are_independent_of_partitioning_and_arrow_batch_size(
    sales, configure, learner
):
    def fit_trees(df) -> list[str]:
        return model.fit(learner(5), df).stages[-1].getOrDefault("trees")

    expected = fit_trees(sales)
    configure(
        NO_BROADCAST_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    )
    assert fit_trees(sales.repartition(5)) == expected
