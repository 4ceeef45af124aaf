"""Tests that jobs training the full price model do not rescan the sales data for each tree."""

import zlib

import pytest

from arpent.catalogue import get_all_jobs
from tests.awkward import (
    make_account,
    flat_sale,
    add_sequential_ids,
    published_advert,
    make_request,
    sale_record,
)
from tests.support import deliver, count_spark_jobs

NUM_TREES = 300
TRAINING_JOBS = [
    "price_requests_score",
    "listings_model_valuation",
    "price_model_train",
    "sales_model_refresh",
    "app_requests_apply",
    "stream_price_history_append",
    "price_model_delivery",
]


def make_synthetic_tables(unit_price: int) -> dict[str, list]:
    """Build synthetic tables with 100 sales, one listing, and one account with a price request."""
    sales = [
        {"surface_reelle_bati": area, "valeur_fonciere": area * unit_price}
        for area in range(20, 120)
    ]
    price_request = make_request(
        "predict", 1, surface=40.0, nombre_pieces=2, arrondissement=11
    )
    return {
        "flat_sales": add_sequential_ids("id", [flat_sale(**sale) for sale in sales]),
        "sale_records": [
            sale_record(**{key: str(sale[key]) for key in sale}) for sale in sales
        ],
        "published_listings": add_sequential_ids("id", [published_advert()]),
        "app_requests": add_sequential_ids("request_id", [price_request]),
        "accounts": [make_account(1)],
        "profile_requests": [],
        "prediction_history": [],
        "address_history": [],
    }


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_training_triggers_fewer_spark_jobs_than_trees(spark, data_dir, name):
    # Use different prices per job so it cannot reuse a model trained by another job.
    for table, rows in make_synthetic_tables(
        8_000 + zlib.crc32(name.encode()) % 5_000
    ).items():
        deliver(data_dir, table, rows)
    result = []
    job_count = count_spark_jobs(
        spark, lambda: result.extend(get_all_jobs()[name](spark, data_dir).collect())
    )
    assert result and 0 < job_count < NUM_TREES
