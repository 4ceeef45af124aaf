"""Process streaming address requests: geocode, save to history and add nearby places."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.loading import (
    record_processed_requests,
    filter_unprocessed_requests,
)
from arpent.plans.accounts.tables import ACCOUNTS, LOOKUPS, MONTH_PARTITION_SQL
from arpent.plans.neighbourhood import geocoding
from arpent.plans.neighbourhood.places import Catalogue
from arpent.plans.neighbourhood.proximity import TOTAL_COLUMNS, collect_nearby_places
from arpent.sources.store import Store, Transaction
from arpent.streaming.runner import DEFAULT_STREAM_CONFIG, Pace, apply_batches

ANSWERED_REQUESTS = "address_lookup_requests"


def with_nearby_places(lookups_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Enrich successful lookups with nearby places, transport source and unavailable sources."""
    provenance = {
        "transport_source": F.lit(catalogue.transport_source).cast("string"),
        "erreurs": F.lit(catalogue.unavailable).cast("array<string>"),
    }
    enriched_df = collect_nearby_places(
        lookups_df.where("statut = 'ok'"), catalogue.places
    ).withColumns(provenance)
    return enriched_df.unionByName(
        lookups_df.where("statut != 'ok'"), allowMissingColumns=True
    )


def process_address_requests(
    requests_df: DataFrame,
    read_catalogue: Callable[[], Catalogue],
    store: Store,
    config: Pace = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Process each address request once and return all stored lookups, without the place lists.

    The catalogue is reloaded for each micro-batch, so a source that recovers is used again.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        flagged_df = geocoding.flag_saved(
            geocoding.resolve_addresses(batch_df), txn.read(ACCOUNTS)
        )
        new_df = filter_unprocessed_requests(
            txn, ANSWERED_REQUESTS, flagged_df, "received_at"
        )
        geocoding.record_addresses(new_df, txn)
        lookups_df = new_df.drop("user_id", "adresse_saisie").withColumnRenamed(
            "received_at", "created_at"
        )
        enriched_df = with_nearby_places(lookups_df, read_catalogue()).withColumn(
            "month", F.expr(MONTH_PARTITION_SQL)
        )
        txn.append(LOOKUPS, enriched_df, partition_by="month")
        record_processed_requests(txn, ANSWERED_REQUESTS, new_df, "received_at")

    apply_batches(
        requests_df.where("kind = 'geocode'"), store, LOOKUPS, process_batch, config
    )
    return store.read(LOOKUPS).select(
        "request_id",
        "statut",
        "adresse_normalisee",
        "saved",
        "transport_source",
        *TOTAL_COLUMNS,
        "erreurs",
    )
