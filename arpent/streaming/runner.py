"""Helpers for running streams that apply each micro-batch to the store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from arpent.sources.store import Store, Transaction
from arpent.sources.workspace import staging_scope


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch, and an optional polling interval for long-running streams."""

    files_per_batch: int = 10_000
    poll_seconds: int | None = None


DEFAULT_STREAM_CONFIG = Pace()


def run_stream(writer: DataStreamWriter, store: Store, name: str, config: Pace) -> None:
    """Run a stream until all available data is processed, or indefinitely if polling is enabled.

    The checkpoint is saved in the store, so the next run on that store resumes from it.
    """
    if config.poll_seconds:
        writer = writer.trigger(processingTime=f"{config.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", f"{store.root}/_streams/{name}").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    config: Pace = DEFAULT_STREAM_CONFIG,
) -> None:
    """Call ``process_batch`` on each micro-batch, in a transaction that also records the batch id.

    Spark replays the last batch after a restart; it is skipped if it was already committed.
    """
    progress_key = f"last batch of {name}"

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        last_batch_id = store.mark(progress_key)
        if last_batch_id is None or batch_id > last_batch_id:
            with staging_scope(store.spark), store.transaction() as txn:
                process_batch(txn, batch)
                txn.set_mark(progress_key, batch_id)

    run_stream(stream.writeStream.foreachBatch(apply_once), store, name, config)
    if store.mark(progress_key) is None:
        # No data has arrived yet. Apply an empty batch to create the tables so they can be read.
        apply_once(store.spark.createDataFrame([], stream.schema), -1)
