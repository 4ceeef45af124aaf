"""Checkpoint and stage intermediate data on shared storage so that it survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from arpent.errors import MissingInputError
from arpent.sources.files import Files

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_settings_lock = threading.Lock()
_staging_dir: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise MissingInputError(
                f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach"
            )
        shared_dir = f"{tempfile.gettempdir()}/arpent-{uuid.uuid4().hex}"
        Files(spark, shared_dir).create_temporary_folder(shared_dir)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


@cache
def _get_application_dir(spark: SparkSession, shared: str) -> str:
    app_dir = f"{shared}/arpent-{uuid.uuid4().hex}"
    Files(spark, app_dir).create_temporary_folder(app_dir)
    return app_dir


def get_scratch_dir(spark: SparkSession, name: str | None = None) -> str:
    """Return a scratch path in the shared directory that is deleted on application exit.

    A given name maps to the same path throughout the session. Without one, the path is unique.
    """
    return f"{_get_application_dir(spark, get_shared_dir(spark))}/{name or uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory to avoid recomputing it."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends, without waiting for GC."""
    with _settings_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _settings_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so it doesn't accumulate in streaming jobs."""
    scope_dir = get_scratch_dir(spark)
    token = _staging_dir.set(scope_dir)
    try:
        with Files(spark, scope_dir).folder_for_block(scope_dir):
            yield
    finally:
        _staging_dir.reset(token)


def stage(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a temporary Parquet table and read it back.

    Unlike ``materialize``, the result is compressed, supports pruning and has a known size, so
    Spark only broadcasts it in a join if it really is small. Upstream shuffle files are no longer
    needed and are released as soon as the write completes.
    """
    spark = df.sparkSession
    scope_dir = _staging_dir.get()
    path = f"{scope_dir}/{uuid.uuid4().hex}" if scope_dir else get_scratch_dir(spark)
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_staged_size_bytes(staged_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by ``stage``."""
    directories = {unquote(path).rpartition("/")[0] for path in staged_df.inputFiles()}
    return sum(
        Files(staged_df.sparkSession, directory).size(directory)
        for directory in directories
    )
