"""Helpers for building small test corpora and inspecting query plans. All text is synthetic."""

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.sources.tables import create_small_df, table_path
from tests.support import get_test_data_dir

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "salt",
    "repeat",
    "masked",
    "kept",
    "content",
    "digest",
    "rank",
    "fingerprint",
    "words",
    "lines",
    "line",
    "stratum",
    "score",
    "passage",
    "language",
    "host",
    "declared",
    "length",
    "piece",
    "offset",
    "token_ids",
    "count",
    "odd.name",
)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a corpus from (doc_id, text) rows, with null metadata and conflicting column names."""
    documents_df = create_small_df(spark, rows, "doc_id bigint, text string")
    metadata_cols = {name: F.lit(None).cast("string") for name in ("lang", "source")}
    conflicting_cols = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return documents_df.withColumns(
        metadata_cols | {"n_chars": F.length("text").cast("long")} | conflicting_cols
    )


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words with little repetition."""
    rng = random.Random(seed)
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "ha",
        "at",
        "en",
        "ing",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 11 + ["."]) for word in words)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_table(name: str, scale_factor: str = "sf0.01") -> pa.Table:
    """Read a sample table with PyArrow, bypassing Spark."""
    return pq.read_table(table_path(get_test_data_dir(scale_factor), name))


def _get_final_plan(executed_df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        executed_df.explain()
    return stdout.getvalue().partition("\n+- == Initial Plan ==")[0]


def count_column_scans(executed_df: DataFrame, column: str) -> int:
    """Count the Parquet scans that read `column` in the final plan of an executed DataFrame."""
    return len(
        re.findall(
            rf"FileScan parquet \[[^\]]*\b{column}#", _get_final_plan(executed_df)
        )
    )


def count_shuffles(executed_df: DataFrame) -> int:
    """Count the shuffles in the final plan of an executed DataFrame."""
    return _get_final_plan(executed_df).count("- Exchange ")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
