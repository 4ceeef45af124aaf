"""Read-only views of the account and history tables for admins and end users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.errors import InvalidOptionError
from arpent.operators.combine import full_outer_join_all, union_by_name
from arpent.operators.ranking import paginate_by_time, with_descending_row_number
from arpent.session import run_concurrently
from arpent.sources.tables import cast_decimals_to_double
from arpent.sources.workspace import materialize

MAX_LISTED_ROWS = 500
# Multiple of the limit to fetch before falling back to joining the full history table.
_OVERFETCH_FACTOR = 10


def _check_limit(limit: int) -> None:
    if not 1 <= limit <= MAX_LISTED_ROWS:
        raise InvalidOptionError(f"The limit must be between 1 and {MAX_LISTED_ROWS}")


def _get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
    return paginate_by_time(df, "created_at", [F.desc("id")], limit)


def build_overview(
    accounts: DataFrame, predictions: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return one row with account counts by role and status, and each history table's row count."""
    return full_outer_join_all(
        [],
        accounts.selectExpr(
            "count(*) AS total_users",
            "count_if(role IN ('admin', 'super_admin')) AS total_admins",
            "count_if(role = 'user') AS total_regular_users",
            "count_if(is_active) AS total_active_users",
        ),
        predictions.selectExpr("count(*) AS total_predictions"),
        addresses.selectExpr("count(*) AS total_addresses"),
    )


def get_latest_accounts(accounts: DataFrame, limit: int) -> DataFrame:
    """Return the most recently created accounts."""
    _check_limit(limit)
    return _get_latest_rows(accounts.drop("updated_at"), limit)


def _get_latest_with_owner(
    history: DataFrame, accounts: DataFrame, limit: int
) -> DataFrame:
    """Return the latest history rows that have a matching account, with its email and names.

    Orphaned rows are rare, so first broadcast a small set of the latest rows to avoid a shuffle.
    Fall back to joining the full history table if too few of them match an account.
    """
    owners = accounts.selectExpr(
        "id AS user_id", "email AS user_email", "first_name", "last_name"
    )
    candidates = _get_latest_rows(history, limit * _OVERFETCH_FACTOR).drop("position")
    matched = materialize(owners.join(F.broadcast(candidates), "user_id"))
    if matched.count() >= limit:
        return _get_latest_rows(matched, limit)
    return _get_latest_rows(owners.join(history, "user_id"), limit)


def get_recent_activity(
    accounts: DataFrame, predictions: DataFrame, addresses: DataFrame, limit: int
) -> DataFrame:
    """Return the latest predictions and the latest address lookups with user details."""
    _check_limit(limit)
    latest_dfs = run_concurrently(
        accounts.sparkSession,
        lambda: _get_latest_with_owner(predictions, accounts, limit),
        lambda: _get_latest_with_owner(addresses, accounts, limit),
    )
    activity = union_by_name(
        df.withColumn("kind", F.lit(kind))
        for kind, df in zip(("prediction", "address"), latest_dfs, strict=True)
    )
    return cast_decimals_to_double(activity).select(
        "kind",
        "position",
        "id",
        "user_id",
        "user_email",
        "first_name",
        "last_name",
        "created_at",
        "surface",
        "nb_pieces",
        "arrondissement",
        "predicted_price",
        "address",
        "latitude",
        "longitude",
    )


def rank_history_rows(predictions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return all history rows, ranked newest first within each user and kind."""
    common_columns = ("id", "user_id", "created_at")
    estimates = cast_decimals_to_double(predictions).selectExpr(
        "'prediction' AS kind",
        *common_columns,
        "predicted_price",
        "if(surface > 0, predicted_price / surface, NULL) AS prix_m2",
    )
    lookups = addresses.selectExpr("'address' AS kind", *common_columns, "address")
    history = union_by_name([estimates, lookups])
    return with_descending_row_number(
        history, ["user_id", "kind"], "created_at", [F.desc("id")]
    ).select(
        "kind",
        "id",
        "user_id",
        "position",
        "created_at",
        "predicted_price",
        "prix_m2",
        "address",
    )
