"""Test helpers for building small input tables, running DuckDB SQL and comparing results."""

import csv
import gzip
import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.operators.joins import BROADCAST_LIMIT_SETTING
from arpent.sources.tables import SCHEMAS, create_small_df
from arpent.sql_statements import load_statement

# Disable broadcast joins, even for the smallest tables.
NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Make AQE treat a few thousand rows on one join key as skew, and disable automatic broadcasts.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_test_data_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build the named input table in Arrow. Omitted columns are null; decimals may be plain numbers."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    typed_rows = [
        {
            **row,
            **{
                key: Decimal(str(row[key]))
                for key in decimal_columns
                if row.get(key) is not None
            },
        }
        for row in rows
    ]
    assert all(
        set(row) <= set(schema.names) for row in typed_rows
    ), f"Unknown column for {name}"
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def deliver(
    data_dir: Path | str, name: str, rows: Iterable[Mapping[str, Any]] | pa.Table
) -> None:
    """Append one Parquet part file to the named input table in ``data_dir``."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: tuple) -> tuple[str, str]:
    """Build a sort key with non-float values first, so rounding errors don't affect row order."""
    exact_values = [value for value in row if not isinstance(value, float)]
    return repr(exact_values), repr(
        [f"{value:z.8g}" for value in row if isinstance(value, float)]
    )


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timestamps are returned as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]


def _values_equal(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10)
    return one == other and type(one) is type(other)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names match in order and rows match in any order."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names, [
        table.column_names for table in tables
    ]
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, name: str, data_dir: Path | str) -> None:
    """Assert that the result matches the output of the library's named SQL statement."""
    assert_same_rows(result, run_sql(load_statement(name), data_dir))


def assert_maps(
    spark: SparkSession, column: Column, expected: Mapping, input_type: str = "string"
) -> None:
    """Assert that an expression over column ``x`` maps each key of ``expected`` to its value."""
    actual = collect_rows(
        create_small_df(spark, zip(expected), f"x {input_type}").select(column)
    )
    assert {
        key: value for key, (value,) in zip(expected, actual, strict=True)
    } == expected


def local_path(location: str) -> Path:
    """Convert a local store location to a filesystem path."""
    return Path(location.removeprefix("file:"))


def read_csv_records(
    directory: str, pattern: str = "*.csv", delimiter: str = ","
) -> list[dict]:
    """Read records from a directory's CSV part files in filename order, without Spark."""
    records = []
    for part in sorted(local_path(directory).glob(pattern)):
        opener = gzip.open if part.suffix == ".gz" else open
        with opener(part, "rt", encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file, delimiter=delimiter)
    return records


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def capture_plan_nodes(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Return the detailed physical plan nodes of every DataFrame ``action`` writes or collects."""
    df_class, nodes = type(spark.range(0)), []

    def with_plan_capture(method: Callable) -> Callable:
        def wrapper(df: DataFrame) -> Any:
            plan = spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
            nodes.extend(re.split(r"\n\(\d+\) ", plan)[1:])
            return method(df)

        return wrapper

    with (
        patch.object(df_class, "collect", with_plan_capture(df_class.collect)),
        patch.object(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        ),
    ):
        action()
    return nodes


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``, excluding streaming micro-batch jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
