"""Shared helpers for corpus operators: table access, text processing and document keys."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from arpent.sources.tables import table_path
from arpent.sources.workspace import stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``conversations`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def window_at(items: Column, start: Column, size: int) -> list[Column]:
    """Return ``size`` array elements from index ``start``; out-of-bounds elements are null."""
    return [F.get(items, start + offset) for offset in range(size)]


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, WHITE_SPACE, "")


def split_into_chunks(text: Column, length: Column) -> Column:
    """Split text into consecutive chunks of up to ``length`` code points, in linear time."""
    return F.regexp_extract_all(text, F.format_string("(?s).{1,%d}+", length), 0)


def document_key() -> Column:
    """Build the key that identifies and sorts documents: by id (nulls last), then by text hash.

    The key is never null and distinguishes different texts with duplicate or null ids. Rows with
    the same key are duplicates of one document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def hash_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Deterministically sample the ``size`` rows with the lowest ``draw``, a hash of ``key``.

    Hashes far above the expected cutoff are filtered out first, so that each task doesn't emit
    ``size`` candidate rows.
    """
    hashed = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64(key), 1))
    oversample_fraction = (2 * size + 50) / max(df.count(), 1)
    return (
        hashed.where(F.col("draw") <= oversample_fraction * 2.0**63)
        .orderBy("draw")
        .limit(size)
    )


def get_columns(df: DataFrame, *, without: str | None = None) -> list[Column]:
    """Return all columns except ``without``, quoting names to handle special characters."""
    return [
        F.col(f"`{name.replace('`', '``')}`") for name in df.columns if name != without
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name``, which must be lowercase, until no column collides with it."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def first_row_per_group(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Return the first row in each partition of an ordered window."""
    rank_col = unique_column_name(df, "place")
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def align_key_type(df: DataFrame, staged: DataFrame) -> DataFrame:
    """Cast ``key`` to its type in the staged table, where all fields are nullable.

    An implicit cast in the join would reshuffle rows that are already partitioned by the key.
    """
    return df.withColumn("key", F.col("key").cast(staged.schema["key"].dataType))


def _to_keyed_rows(documents: DataFrame) -> DataFrame:
    return documents.select(document_key().alias("key"), F.struct("*").alias("row"))


def keep_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row for each document listed in the ``key`` column of ``keys``."""
    tiebreakers = [F.col("row")[name] for name in documents.columns if name != "text"]
    dedup_window = Window.partitionBy("key").orderBy(
        F.struct(*tiebreakers).cast("string")
    )
    keep_keys = stage(keys.select("key"))
    deduplicated = first_row_per_group(
        align_key_type(_to_keyed_rows(documents), keep_keys), dedup_window
    )
    return deduplicated.join(keep_keys, "key", "left_semi").select("row.*")


def drop_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop all rows of the documents listed in the ``key`` column of ``keys``."""
    drop_keys = stage(keys.select("key").distinct())
    return _to_keyed_rows(documents).join(drop_keys, "key", "left_anti").select("row.*")
