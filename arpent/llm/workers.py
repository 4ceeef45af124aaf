"""Helpers for running vectorised Python on executors in size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arpent.sources.files import Files
from arpent.sources.workspace import get_scratch_dir

BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def _ship_library(context: SparkContext) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_module_sources(files("arpent"), "arpent"):
            archive.writestr(path, source)
    spark = SparkSession.active()
    archive_path = get_scratch_dir(spark, "arpent-modules.zip")
    Files(spark, archive_path).create(archive_path, buffer.getvalue())
    context.addPyFile(archive_path)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def slice_batch(batch: Batch, max_bytes: int = SLICE_BYTES) -> Iterator[Batch]:
    """Yield consecutive slices of at most ``max_bytes``. A single row may exceed the limit."""
    if len(batch) <= 1 or batch.nbytes <= max_bytes:
        yield batch
    else:
        middle = len(batch) // 2
        yield from slice_batch(batch.slice(0, middle), max_bytes)
        yield from slice_batch(batch.slice(middle), max_bytes)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of a column."""
    prepare_workers(spark)

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in slice_batch(values, max_bytes)]
        )

    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to size-limited batch slices using ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(
            chunk for batch in batches for chunk in slice_batch(batch)
        ),
        schema,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a ``ListArray`` by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
