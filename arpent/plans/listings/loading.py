"""Load the three listing layers into their target tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from arpent.functions.moments import timestamp_ntz_literal
from arpent.operators.combine import union_by_name
from arpent.operators.loading import fingerprint, load_batch, max_lengths, not_null
from arpent.plans.listings.refresh import GOLDEN, MASTER, SOURCE
from arpent.session import run_concurrently
from arpent.sources.store import Store

PUBLISHED_LISTINGS = "published_listings"

_COMMON_CONSTRAINTS = max_lengths({"source": 100})
_GOLDEN_CONSTRAINTS = _COMMON_CONSTRAINTS | not_null("type") | max_lengths({"type": 50})

# Layer -> (source table, target table, target constraints).
_TARGETS = {
    "source": (SOURCE, "source_listings_archive", _COMMON_CONSTRAINTS),
    "master": (MASTER, "master_listings_archive", _COMMON_CONSTRAINTS),
    "golden": (GOLDEN, PUBLISHED_LISTINGS, _GOLDEN_CONSTRAINTS),
}


def load_layers(store: Store, loaded_at: datetime) -> DataFrame:
    """Idempotently append each layer to its table and return row counts by layer and source."""
    with store.transaction() as txn:

        def load_layer(layer: str) -> DataFrame:
            source_table, target_table, constraints = _TARGETS[layer]
            batch = txn.read(source_table)
            txn.create_if_absent(target_table, batch.schema)
            # Fingerprint before adding the load timestamp so that a rerun gets the same batch key.
            batch_key = fingerprint(batch)
            if layer == "golden":
                batch = batch.withColumn(
                    "date_scraping", timestamp_ntz_literal(loaded_at)
                )
            result = load_batch(
                txn, target_table, batch, batch_key, constraints, identity=["id"]
            )
            return result.counts_by("source").selectExpr(f"'{layer}' AS level", "*")

        reports = run_concurrently(
            store.spark, *(partial(load_layer, layer) for layer in _TARGETS)
        )
    return union_by_name(reports)
