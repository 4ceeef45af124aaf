"""Training data for the price model: quality checks, filtering and train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.districts import DISTRICTS, FIRST_DISTRICT, LAST_DISTRICT
from arpent.operators.holdout import holdout_condition
from arpent.sources.tables import cast_decimals_to_double, require_columns

AREA = "surface_reelle_bati"
ROOMS = "nombre_pieces_principales"
DISTRICT = "arrondissement"
FEATURES = (AREA, ROOMS, DISTRICT)
PRICE = "valeur_fonciere"
MODEL_COLUMNS = (*FEATURES, PRICE)

TEST_FRACTION = 0.2
SEED = 42
MINIMUM_ROWS = 100_000

_VALID_DISTRICT_FILTER = f"{DISTRICT} BETWEEN {FIRST_DISTRICT} AND {LAST_DISTRICT}"
_USABLE_SALES_FILTER = (
    f"{AREA} > 0 AND {ROOMS} > 0 AND {PRICE} > 0 AND {_VALID_DISTRICT_FILTER}"
)


def check_training_data(
    sales: DataFrame, minimum_rows: int = MINIMUM_ROWS
) -> DataFrame:
    """Return the results of five quality checks run in one pass, with ``gate_open`` if all succeed.

    A missing model column fails ``columns_present`` and is treated as null in the other checks.
    """
    missing_cols = [name for name in MODEL_COLUMNS if name not in sales.columns]
    has_null = " OR ".join(f"{name} IS NULL" for name in MODEL_COLUMNS)
    district_counts = (
        sales.withColumns({name: F.lit(None).cast("int") for name in missing_cols})
        .groupBy(DISTRICT)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"count_if({has_null}) AS incomplete"),
            F.expr(f"count_if(NOT ({_USABLE_SALES_FILTER})) AS invalid"),
        )
    )
    metric_exprs = {
        "enough_rows": "coalesce(sum(rows), 0)",
        "columns_present": f"{len(missing_cols)}L",
        "no_missing": "coalesce(sum(incomplete), 0)",
        "valid_values": "coalesce(sum(invalid), 0)",
        "all_districts": (
            f"{len(DISTRICTS)} - count_if({_VALID_DISTRICT_FILTER}) + count_if(NOT {_VALID_DISTRICT_FILTER})"
        ),
    }
    conditions = {name: f"{name} = 0" for name in metric_exprs}
    conditions["enough_rows"] = f"enough_rows >= {minimum_rows}"
    stack_args = ", ".join(
        f"'{name}', {name}, {condition}" for name, condition in conditions.items()
    )
    totals = district_counts.selectExpr(
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
    )
    return totals.selectExpr(
        f"stack({len(conditions)}, {stack_args}) AS (check_name, observed, passed)",
        f"{' AND '.join(conditions.values())} AS gate_open",
    )


def filter_usable_sales(sales: DataFrame) -> DataFrame:
    """Return the id, features and price of sales with positive values and a valid district."""
    require_columns(sales, ("id", *MODEL_COLUMNS), "the sales")
    return cast_decimals_to_double(
        sales.where(_USABLE_SALES_FILTER).select("id", *MODEL_COLUMNS)
    )


def split_sales(
    sales: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the usable sales with a ``split`` column set to 'train' or 'test'."""
    usable_sales = filter_usable_sales(sales)
    is_test = holdout_condition(usable_sales, "id", test_fraction, seed)
    return usable_sales.withColumn("split", F.when(is_test, "test").otherwise("train"))
