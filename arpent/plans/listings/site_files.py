"""Land the five sites' raw listing files and merge them into one source dataset."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.errors import MissingInputError
from arpent.functions.text import FILE_NULL_TOKENS
from arpent.operators.combine import union_by_name
from arpent.session import run_concurrently
from arpent.sources.formats import CSV, read_text_csv
from arpent.sources.store import Store
from arpent.sources.tables import require_columns

MERGED_LISTINGS = "merged_listings"

_COMMON_COLUMNS = (
    "id",
    "type",
    "prix",
    "surface",
    "nb_pieces",
    "localisation",
    "details",
)
_COLUMNS_WITH_UNIT_PRICE = (*_COMMON_COLUMNS[:3], "prix_m2", *_COMMON_COLUMNS[3:])
SITE_COLUMNS = {
    "site_a": _COMMON_COLUMNS,
    "site_b": _COMMON_COLUMNS,
    "site_c": _COLUMNS_WITH_UNIT_PRICE,
    "site_d": _COLUMNS_WITH_UNIT_PRICE,
    "site_e": _COMMON_COLUMNS,
}


def land_site_files(raw_df: DataFrame, store: Store) -> dict[str, str]:
    """Write each site's listings as CSV with that site's schema and return the paths by site."""
    with store.transaction() as txn:

        def write_site(site: str) -> None:
            site_df = raw_df.where(F.col("source") == site).select(*SITE_COLUMNS[site])
            txn.replace(f"{site}_listings", site_df, CSV)

        run_concurrently(
            store.spark, *(partial(write_site, site) for site in SITE_COLUMNS)
        )
    return {site: store.folders(f"{site}_listings")[0] for site in SITE_COLUMNS}


def merge_site_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union the site files as raw text and add a ``source`` column. Every file is required."""
    if missing_sites := sorted(set(SITE_COLUMNS) - set(paths)):
        raise MissingInputError(f"No advert file for {', '.join(missing_sites)}")
    site_dfs = []
    for site, path in paths.items():
        site_df = read_text_csv(spark, path)
        require_columns(site_df, SITE_COLUMNS.get(site, _COMMON_COLUMNS), path)
        site_dfs.append(site_df.withColumn("source", F.lit(site)))
    text_cols = [*_COMMON_COLUMNS[1:], "prix_m2"]
    merged_df = union_by_name(site_dfs).selectExpr(
        "CAST(id AS bigint) AS id", "source", *text_cols
    )
    return merged_df.replace(list(FILE_NULL_TOKENS), None, text_cols)
