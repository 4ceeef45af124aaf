"""Helpers for the application request queue, which several domains consume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.joins import left_join_bypassing_null_keys

# Aggregate expression for the id of the earliest received request in a group.
EARLIEST_REQUEST = "min(struct(received_at, request_id)).request_id"


def select_requests(
    queue: DataFrame, kind: str | tuple[str, ...], *columns: str
) -> DataFrame:
    """Filter requests by kind, select ``request_id`` and the given SQL columns, and deduplicate.

    Redelivered requests are exact duplicates, so ``distinct`` leaves one row per request.
    """
    kinds = [kind] if isinstance(kind, str) else list(kind)
    return (
        queue.where(F.col("kind").isin(kinds))
        .selectExpr("request_id", *columns)
        .distinct()
    )


def with_caller_role(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``caller_role``, which is null unless ``user_id`` matches an active account."""
    caller_roles = accounts.where("is_active").selectExpr(
        "id AS user_id", "role AS caller_role"
    )
    return left_join_bypassing_null_keys(requests, caller_roles, "user_id")


def flag_earliest(requests: DataFrame, condition: str, *keys: str) -> DataFrame:
    """Add ``is_earliest``, true for the earliest request per key that satisfies ``condition``.

    The earliest requests are found by aggregation and joined back on the request id, which avoids
    skew from sending all requests for a hot key to one task.
    """
    earliest_id = F.expr(f"{EARLIEST_REQUEST} AS request_id")
    earliest_requests = requests.where(condition).groupBy(*keys).agg(earliest_id)
    flags = earliest_requests.selectExpr("request_id", "true AS is_earliest")
    return requests.join(flags, "request_id", "left").fillna(False, ["is_earliest"])
