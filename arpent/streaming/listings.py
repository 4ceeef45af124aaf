"""Incremental ingestion of scraped listings into the golden table.

Each batch only appends one observation per listing, so its cost doesn't grow with the table and
no existing data is rewritten. Observations are merged on read using min and max, which makes the
result independent of batch order and idempotent under replay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.rules import violates_any
from arpent.plans.listings.levels import (
    GOLDEN_COLUMNS,
    IS_GOLDEN,
    build_keyed_candidates,
)
from arpent.plans.quality.anomalies import LISTING_AMOUNT_RULES
from arpent.sources.store import Snapshot, Store, Transaction
from arpent.streaming.runner import DEFAULT_STREAM_CONFIG, Pace, apply_batches

STREAMED_LISTINGS = "streamed_listings"

_OBSERVATION_COLUMNS = ("advert_key", *GOLDEN_COLUMNS, "id", "date_scraping")


def extract_golden_observations(raw: DataFrame) -> DataFrame:
    """Return the raw listings that qualify for the golden table, with their deduplication key."""
    candidates = build_keyed_candidates(raw, keep=["date_scraping"])
    golden = candidates.where(f"NOT excluded AND {IS_GOLDEN}")
    return golden.where(~violates_any(LISTING_AMOUNT_RULES)).select(
        *_OBSERVATION_COLUMNS
    )


def _deduplicate_listings(observations: DataFrame) -> DataFrame:
    """Return one row per listing, with its smallest id and latest scrape time."""
    return observations.groupBy("advert_key", *GOLDEN_COLUMNS).agg(
        F.expr("min(id) AS id"), F.expr("max(date_scraping) AS date_scraping")
    )


def absorb_adverts(changes: Transaction, raw: DataFrame) -> None:
    """Append a batch's deduplicated observations of new and existing listings."""
    changes.append(
        STREAMED_LISTINGS, _deduplicate_listings(extract_golden_observations(raw))
    )


def read_streamed_listings(snapshot: Snapshot) -> DataFrame:
    """Read the golden table, deduplicated across all ingested batches."""
    listings = _deduplicate_listings(snapshot.read(STREAMED_LISTINGS))
    return listings.select("id", *GOLDEN_COLUMNS, "date_scraping")


def ingest_listings(
    raw: DataFrame,
    store: Store,
    config: Pace = DEFAULT_STREAM_CONFIG,
    compact: bool = False,
) -> DataFrame:
    """Ingest new batches from a stream of raw listings and return the golden table.

    With ``compact``, the stored observations are then rewritten as one row per listing.
    """
    apply_batches(raw, store, STREAMED_LISTINGS, absorb_adverts, config)
    if compact:
        with store.transaction() as changes:
            changes.replace(
                STREAMED_LISTINGS,
                _deduplicate_listings(changes.read(STREAMED_LISTINGS)),
            )
    return read_streamed_listings(store)
