"""Tests for large-table input layouts: partition directories and late-arriving files."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from arpent.catalogue import get_all_jobs
from arpent.sources.tables import table_path
from arpent.streaming.jobs import stream_district_predictions
from tests.awkward import prediction
from tests.support import assert_matches_sql, get_test_data_dir, deliver, collect_rows


@pytest.mark.parametrize(
    "name", ["sales_export_csv", "sales_table_load", "stream_sales_monthly_upsert"]
)
def test_reads_partitioned_tables(spark, data_dir, name):
    unpartitioned_dir = get_test_data_dir("sf0.001")
    partition_columns = {
        "sale_records": ["file_year", "code_departement"],
        "flat_sales": ["annee_vente"],
    }
    for table, columns in partition_columns.items():
        arrow_table = pq.read_table(table_path(unpartitioned_dir, table))
        pq.write_to_dataset(
            arrow_table, table_path(data_dir, table), partition_cols=columns
        )
    assert_matches_sql(get_all_jobs()[name](spark, data_dir), name, unpartitioned_dir)


def test_stream_processes_late_file_with_old_modification_time(
    spark, data_dir, store_dir
):
    deliver(data_dir, "prediction_history", [prediction(1, id=1)])
    stream_district_predictions(spark, data_dir, store_dir=store_dir)
    deliver(data_dir, "prediction_history", [prediction(1, id=2)])
    os.utime(
        Path(table_path(data_dir, "prediction_history")) / "part-1.parquet", (1e9, 1e9)
    )
    daily_df = stream_district_predictions(spark, data_dir, store_dir=store_dir)
    assert collect_rows(daily_df, "predictions") == [(2,)]
