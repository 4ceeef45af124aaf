"""Check, unique and foreign key constraints for the file-based account and history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.districts import FIRST_DISTRICT, LAST_DISTRICT
from arpent.operators.combine import union_by_name
from arpent.operators.rules import count_violations, out_of_range

_ROW_RULES = {
    "accounts": {
        "email_blank": "trim(email) = ''",
        "email_too_long": "length(email) > 255",
        "name_too_long": "length(first_name) > 100 OR length(last_name) > 100",
        "role_unknown": "role NOT IN ('user', 'admin', 'super_admin')",
    },
    "prediction_history": {
        "surface_not_positive": "surface <= 0",
        "rooms_not_positive": "nb_pieces <= 0",
        "district_out_of_range": out_of_range(
            "arrondissement", FIRST_DISTRICT, LAST_DISTRICT
        ),
        "price_negative": "predicted_price < 0",
    },
    "address_history": {
        "address_blank": "trim(address) = ''",
        "latitude_out_of_range": out_of_range("latitude", -90, 90),
        "longitude_out_of_range": out_of_range("longitude", -180, 180),
    },
}


def _count_rows_by_key(df: DataFrame, key_expr: str) -> DataFrame:
    """Return row count and min id per key. Map-side aggregation shrinks hot keys pre-shuffle."""
    return df.groupBy(F.expr(f"{key_expr} AS key")).agg(
        F.expr("count(*) AS rows"), F.expr("min(id) AS first_id")
    )


def _summarize_key_violations(
    key_counts: DataFrame, rule: str, condition: str
) -> DataFrame:
    return key_counts.selectExpr(
        f"'{rule}' AS rule",
        "coalesce(sum(rows), 0) AS checked",
        f"coalesce(sum(if({condition}, rows, 0)), 0) AS violations",
        f"min(if({condition}, first_id, NULL)) AS first_id",
    )


def build_constraint_report(
    accounts: DataFrame, predictions: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Report rows checked, violation count and smallest violating id per table and rule."""
    history_tables = {"prediction_history": predictions, "address_history": addresses}
    results = [
        (table, count_violations(df, _ROW_RULES[table]))
        for table, df in {"accounts": accounts, **history_tables}.items()
    ]
    email_counts = _count_rows_by_key(accounts, "lower(email)")
    results.append(
        (
            "accounts",
            _summarize_key_violations(email_counts, "email_duplicate", "rows > 1"),
        )
    )
    known_users = accounts.selectExpr("id AS key", "true AS has_account")
    for table, df in history_tables.items():
        user_counts = _count_rows_by_key(df, "user_id").join(known_users, "key", "left")
        results.append(
            (
                table,
                _summarize_key_violations(
                    user_counts, "user_unknown", "has_account IS NULL"
                ),
            )
        )
    return union_by_name(
        summary.selectExpr(
            f"'{table}' AS table_name", "rule", "checked", "violations", "first_id"
        )
        for table, summary in results
    )
