"""Entry points for data collection jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.plans.collection import cards, census, run, sale_files
from arpent.plans.collection.status import get_overall_status
from arpent.sources.inputs import read_table
from arpent.sources.store import open_store
from arpent.sources.tables import create_small_df
from arpent.sources.workspace import materialize


def sales_landing_check(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    years: Sequence[int] | None = None,
    force: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Land the yearly sale files and report the row count and missing columns for each year."""
    records = read_table(spark, data_dir, "sale_records")
    store = open_store(spark, store_dir)
    checks = sale_files.collect_sale_files(records, store, years, force, dry_run)
    overall_status = get_overall_status(check.statut for check in checks)
    return create_small_df(
        spark,
        [(*check, overall_status) for check in checks],
        """annee int, fichier string, lignes bigint, colonnes_manquantes array<string>,
        colonnes_ok boolean, statut string, statut_global string""",
    )


def _extract_site_cards(
    spark: SparkSession, data_dir: str, store_dir: str | None, site: str
) -> DataFrame:
    listings = materialize(
        cards.extract_cards(read_table(spark, data_dir, "listing_pages"), site)
    )
    cards.write_cards(listings, open_store(spark, store_dir), site)
    return listings


def site_a_cards_extract(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Extract listings from site_a, whose cards embed their attributes in free text."""
    return _extract_site_cards(spark, data_dir, store_dir, "site_a")


def site_b_cards_extract(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Extract listings from site_b, whose cards usually have a facts block."""
    return _extract_site_cards(spark, data_dir, store_dir, "site_b")


def site_c_cards_extract(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Extract listings from site_c, whose cards have a list of facts and a price per m²."""
    return _extract_site_cards(spark, data_dir, store_dir, "site_c")


def site_d_cards_extract(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Extract listings from site_d, whose cards have a headline and tags."""
    return _extract_site_cards(spark, data_dir, store_dir, "site_d")


def site_e_cards_extract(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Extract listings from site_e, whose headlines contain a decimal area."""
    return _extract_site_cards(spark, data_dir, store_dir, "site_e")


def shop_census_snapshot(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Validate each fetched shop census and publish the latest valid one as the snapshot."""
    documents = census.validate_documents(
        read_table(spark, data_dir, "open_data_files")
    )
    latest = census.publish_snapshot(documents, open_store(spark, store_dir))
    is_published = F.col("file_id") == latest.file_id if latest else F.lit(False)
    return documents.select(
        "file_id", "statut", "nombre_resultats", is_published.alias("published")
    )


def collection_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    only: Sequence[str] = (),
    skip: Sequence[str] = (),
    dry_run: bool = False,
    continue_on_error: bool = True,
) -> DataFrame:
    """Ingest the census, sale files and listings from all five sites, and report on each step."""
    store = open_store(spark, store_dir)
    steps = run.build_collection_steps(partial(read_table, spark, data_dir), store)
    results = run.run_steps(steps, store, only, skip, dry_run, continue_on_error)
    overall_status = get_overall_status(result.statut for result in results)
    return create_small_df(
        spark,
        [(*result, overall_status) for result in results],
        """position int, nom string, lignes bigint, statut string, duree_secondes double,
        statut_global string""",
    ).select("position", "nom", "lignes", "statut", "statut_global", "duree_secondes")
