"""Land and validate the yearly files of official sale records."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.errors import MissingInputError
from arpent.operators.combine import union_by_name
from arpent.plans.collection.status import DRY_RUN, FAILED, OK, get_overall_status
from arpent.session import run_concurrently
from arpent.sources.files import Files
from arpent.sources.formats import GZIP_CSV, read_text_csv
from arpent.sources.store import Snapshot, Store
from arpent.sources.tables import SALE_RECORD_COLUMNS

SALE_FILES = "sale_files"
LANDING_REPORT = "sale_files_report.json"
EXPECTED_YEARS = (2021, 2022, 2023, 2024, 2025)
REQUIRED_COLUMNS = frozenset(SALE_RECORD_COLUMNS) - {"nom_commune", "adresse_nom_voie"}


class FileCheck(NamedTuple):
    """Validation result for one year's file."""

    annee: int
    fichier: str
    lignes: int
    colonnes_manquantes: list[str]
    colonnes_ok: bool
    statut: str


def list_landed_files(store: Snapshot) -> dict[int, str]:
    """Return the partition path of each landed year."""
    years = store.partitions(SALE_FILES)
    return {int(year): store.folders(SALE_FILES, [year])[0] for year in years}


def list_delivered_files(spark: SparkSession, input_dir: str) -> dict[int, str]:
    """Return the paths of the ``75-<year>.csv[.gz]`` files in a directory, keyed by year."""
    filenames = Files(spark, input_dir).names_in(input_dir)
    matches = (re.fullmatch(r"75-(\d{4})\.csv(\.gz)?", name) for name in filenames)
    paths = {int(match[1]): f"{input_dir}/{match[0]}" for match in matches if match}
    if not paths:
        raise MissingInputError(f"There is no yearly sale file in {input_dir}")
    return paths


def _group_years_by_schema(records: DataFrame) -> dict[tuple[str, ...], list[int]]:
    """Group years by their populated columns so that each schema is written in one pass."""
    non_null_counts = (
        F.expr(f"count({name}) AS {name}") for name in SALE_RECORD_COLUMNS
    )
    years_by_schema = defaultdict(list)
    for row in records.groupBy("file_year").agg(*non_null_counts).collect():
        years_by_schema[
            tuple(name for name in SALE_RECORD_COLUMNS if row[name])
        ].append(row.file_year)
    return years_by_schema


def land_sale_files(
    records: DataFrame, store: Store, force: bool = False
) -> dict[int, str]:
    """Write each ``file_year`` as gzip CSV with a header, omitting its all-null columns.

    Years already landed are skipped unless ``force`` is set. Returns the new paths by year.
    """
    if not force:
        records = records.where(
            ~F.col("file_year").isin(list(list_landed_files(store)))
        )
    years_by_schema = _group_years_by_schema(records)
    if not years_by_schema:
        return {}
    with store.transaction() as txn:

        def write_partitions(columns: tuple[str, ...], years: list[int]) -> None:
            df = records.where(F.col("file_year").isin(years))
            df = df.selectExpr(*columns, "file_year", "file_year AS annee")
            txn.replace_partitions(SALE_FILES, df, "annee", GZIP_CSV)

        run_concurrently(
            store.spark,
            *(partial(write_partitions, *group) for group in years_by_schema.items()),
        )
    paths = list_landed_files(store)
    return {year: paths[year] for years in years_by_schema.values() for year in years}


def check_files(
    spark: SparkSession, paths: Mapping[int, str], years: Iterable[int]
) -> list[FileCheck]:
    """Validate the header and count the rows of each year's file. Missing or empty files fail."""
    years = sorted(years)
    dfs_by_year = {
        year: read_text_csv(spark, paths[year]) for year in years if year in paths
    }
    row_counts = {}
    if dfs_by_year:
        records = union_by_name(
            df.selectExpr(f"{year} AS annee") for year, df in dfs_by_year.items()
        )
        row_counts = dict(records.groupBy("annee").count().collect())
    checks = []
    for year in years:
        missing = sorted(
            REQUIRED_COLUMNS.difference(
                dfs_by_year[year].columns if year in dfs_by_year else ()
            )
        )
        row_count = row_counts.get(year, 0)
        status = OK if row_count and not missing else FAILED
        checks.append(
            FileCheck(year, f"75-{year}.csv", row_count, missing, not missing, status)
        )
    return checks


def collect_sale_files(
    records: DataFrame,
    store: Store,
    years: Iterable[int] | None = None,
    force: bool = False,
    dry_run: bool = False,
) -> list[FileCheck]:
    """Land the sale files, validate them and write the report.

    ``years`` defaults to the expected years plus any other landed year. A dry run skips landing
    and only validates existing files.
    """
    if years is not None:
        years = list(years)
        records = records.where(F.col("file_year").isin(years))
    if not dry_run:
        land_sale_files(records, store, force)
    paths = list_landed_files(store)
    checks = check_files(
        store.spark, paths, {*EXPECTED_YEARS, *paths} if years is None else years
    )
    if dry_run:
        checks = [
            check if check.annee in paths else check._replace(statut=DRY_RUN)
            for check in checks
        ]
    report = {
        "genere_le": datetime.now(UTC),
        "statut_global": get_overall_status(check.statut for check in checks),
        "fichiers": [check._asdict() for check in checks],
    }
    with store.transaction() as txn:
        txn.write_json(LANDING_REPORT, report)
    return checks
