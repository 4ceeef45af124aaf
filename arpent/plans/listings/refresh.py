"""Write the listing layers, along with reports of dropped rows.

Each step reads the previous layer within the same transaction, so a full refresh is committed
atomically. Report metrics are observed during the writes and need no extra pass over the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.evaluation import observed
from arpent.operators.rules import violates_any
from arpent.plans.listings import levels
from arpent.plans.listings.fields import AMOUNT_COLUMNS
from arpent.plans.quality.anomalies import LISTING_AMOUNT_RULES
from arpent.sources.formats import SEMICOLON_CSV
from arpent.sources.store import Store, Transaction

SOURCE = "source_listings"
MASTER = "master_listings"
GOLDEN = "golden_listings"
MASTER_REPORT = "master_report.json"
GOLDEN_REPORT = "golden_report.json"
ANOMALY_REPORT = "golden_anomaly_report.json"


def write_master(txn: Transaction, raw_df: DataFrame) -> None:
    """Write the master layer: typed, deduplicated listings with an in-scope property type."""
    deduplicated_df, metrics = observed(
        levels.deduplicate(levels.normalize(raw_df)),
        raw_rows=F.sum("copies"),
        excluded_type=F.expr("sum(if(excluded, copies, 0))"),
        duplicates=F.expr("sum(if(excluded, 0, copies - 1))"),
        rows=F.expr("count_if(NOT excluded)"),
    )
    in_scope_df = deduplicated_df.where("NOT excluded").select(
        "id", *levels.LISTING_COLUMNS
    )
    txn.replace(MASTER, in_scope_df, SEMICOLON_CSV)
    txn.write_json(MASTER_REPORT, metrics.get)


def write_golden(txn: Transaction) -> None:
    """Write the master listings that are in Paris and complete after filling from free text."""
    filled_df, metrics = observed(
        levels.fill_missing_fields(txn.read(MASTER)),
        **{
            f"filled_{name}": F.expr(f"count_if({levels.was_filled(name)})")
            for name in AMOUNT_COLUMNS
        },
        outside_paris=F.expr(f"count_if(NOT {levels.IN_PARIS})"),
        incomplete=F.expr(
            f"count_if({levels.IN_PARIS} AND NOT {levels.HAS_ALL_AMOUNTS})"
        ),
        rows=F.expr(f"count_if({levels.IS_GOLDEN})"),
    )
    txn.replace(
        GOLDEN, filled_df.where(levels.IS_GOLDEN).select("id", *levels.GOLDEN_COLUMNS)
    )
    txn.write_json(GOLDEN_REPORT, metrics.get)


def remove_anomalies(txn: Transaction) -> None:
    """Remove listings with anomalous amounts from the golden layer. The removal is idempotent."""
    is_anomaly = violates_any(LISTING_AMOUNT_RULES)
    golden_df, metrics = observed(
        txn.read(GOLDEN),
        **{
            name: F.expr(f"count_if({rule})")
            for name, rule in LISTING_AMOUNT_RULES.items()
        },
        removed=F.count_if(is_anomaly),
        remaining=F.count_if(~is_anomaly),
    )
    txn.replace(GOLDEN, golden_df.where(~is_anomaly))
    txn.write_json(ANOMALY_REPORT, metrics.get)


def refresh_layers(raw_df: DataFrame, store: Store) -> None:
    """Rebuild the source, master and golden layers and remove anomalies in one transaction."""
    with store.transaction() as txn:
        txn.replace(SOURCE, raw_df)
        write_master(txn, txn.read(SOURCE))
        write_golden(txn)
        remove_anomalies(txn)
