"""Read input tables from a data directory.

A data directory contains one Parquet file or directory ``<name>.parquet`` per table, optionally
partitioned. A store can be passed instead, so that reports reflect committed loads and deletes.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from arpent.errors import InvalidOptionError, MissingInputError
from arpent.sources.files import Files
from arpent.sources.store import Store
from arpent.sources.tables import SCHEMAS, create_small_df, table_path


@contextmanager
def _translate_missing_table_error(data_dir: str, name: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"There is no table {name} in {data_dir}") from error


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    with _translate_missing_table_error(data_dir, name):
        return Store(spark, data_dir).read_input(name)


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it is missing."""
    store = Store(spark, data_dir)
    if not store.has_input(name):
        return create_small_df(spark, [], SCHEMAS[name])
    return store.read_input(name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that ingests new files as they arrive.

    Tables modified by a store are rejected because they are rewritten rather than append-only.
    """
    store = Store(spark, data_dir)
    if store.has_changed(name):
        raise InvalidOptionError(
            f"{data_dir} has changed {name}, so only batch jobs can read it"
        )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source_dir = store.data_dir
    path = table_path(source_dir, name)
    # The streaming file source requires a directory or glob, so use a glob for single-file tables.
    is_file = Files(spark, path).is_file(path)
    with _translate_missing_table_error(data_dir, name):
        return reader.parquet(
            table_path(source_dir, f"{{{name}}}") if is_file else path
        )
