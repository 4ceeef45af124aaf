"""Job entry points for inspecting and compacting a store."""

from pyspark.sql import DataFrame, SparkSession

from arpent.errors import MissingInputError
from arpent.sources.store import Store
from arpent.sources.tables import create_small_df


def _open_existing_store(spark: SparkSession, root: str) -> Store:
    store = Store(spark, root)
    if not store.version:
        raise MissingInputError(f"Nothing has been published in {root}")
    return store


def store_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current and superseded (expirable) output paths of the store at ``data_dir``."""
    store = _open_existing_store(spark, data_dir)
    outputs = [
        (name, path)
        for name, paths in sorted(store.locations().items())
        for path in paths
    ]
    rows = [("current", *output) for output in outputs]
    rows += [("superseded", None, path) for path in store.superseded()]
    return create_small_df(spark, rows, "state string, name string, location string")


def store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files that batch loads and streams have appended to a store's tables."""
    with _open_existing_store(spark, data_dir).transaction() as txn:
        txn.merge_appends()
    return store_contents(spark, data_dir)
