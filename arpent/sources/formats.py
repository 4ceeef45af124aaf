"""Output file formats and readers for external CSV files."""

import csv
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from arpent.errors import MissingInputError
from arpent.functions.text import NOT_AVAILABLE
from arpent.sources.files import Files

# RFC 4180 quoting that preserves values exactly, including outer whitespace, quotes and newlines.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files aren't splittable, so cap their size to limit the work per read task.
    "maxRecordsPerFile": "1000000",
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    # An unquoted empty field maps to this sentinel and becomes null; "" stays an empty string.
    "nullValue": "\uffff\ufffe",
}
# With enforceSchema disabled, Spark rejects files whose header doesn't match the declared schema.
_INTERNAL_CSV_READ_OPTIONS = {
    **_CSV_READ_OPTIONS,
    "lineSep": "\n",
    "enforceSchema": "false",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    source: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
TEXT = FileFormat("text")
JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"})
CSV = FileFormat("csv", _CSV_WRITE_OPTIONS, _INTERNAL_CSV_READ_OPTIONS)
SEMICOLON_CSV = FileFormat(
    "csv",
    {**_CSV_WRITE_OPTIONS, "sep": ";"},
    {**_INTERNAL_CSV_READ_OPTIONS, "sep": ";"},
)
GZIP_CSV = FileFormat(
    "csv",
    {**_CSV_WRITE_OPTIONS, "compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
    _INTERNAL_CSV_READ_OPTIONS,
)
COLLECTOR_CSV = FileFormat(
    "csv",
    {**_CSV_WRITE_OPTIONS, "nullValue": NOT_AVAILABLE},
    _INTERNAL_CSV_READ_OPTIONS,
)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the trimmed, lowercase column names of a CSV file or a directory of part files."""
    fs = Files(spark, path)
    if not fs.exists(path):
        raise MissingInputError(f"No such file: {path}")
    first_file = fs.first_file(path)
    header = fs.first_line(first_file).removeprefix("\ufeff") if first_file else ""
    return [name.strip().lower() for name in next(csv.reader([header]))]


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an external CSV file, optionally compressed, with all columns as strings."""
    schema = StructType(
        [StructField(name, StringType()) for name in read_csv_header(spark, path)]
    )
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)
