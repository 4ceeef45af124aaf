"""Price model usage per district: prediction counts and the latest prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.sources.tables import cast_decimals_to_double


def aggregate_estimates(history: DataFrame, *period_cols: Column) -> DataFrame:
    """Count ``predictions`` and keep the ``latest`` one per district and, optionally, period.

    Partial aggregates can be merged by summing ``predictions`` and taking the max of ``latest``.
    """
    return history.groupBy(*period_cols, "arrondissement").agg(
        F.expr("count(*) AS predictions"),
        F.expr("max(struct(created_at, id, predicted_price, surface)) AS latest"),
    )


def with_latest_estimate(aggregates: DataFrame) -> DataFrame:
    """Flatten the ``latest`` struct from ``aggregate_estimates`` into time, price and area."""
    flattened = aggregates.selectExpr(
        "* EXCEPT (latest)",
        "latest.created_at AS last_at",
        "latest.predicted_price AS last_price",
        "latest.surface AS last_surface",
    )
    return cast_decimals_to_double(flattened)
