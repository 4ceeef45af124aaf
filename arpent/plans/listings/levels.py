"""Transform raw listings into master and golden rows, and audit the rows dropped at each step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.text import placeholder_to_null
from arpent.operators.evaluation import evaluate_once
from arpent.operators.rules import violates_any
from arpent.plans.listings import fields
from arpent.plans.listings.fields import AMOUNT_COLUMNS
from arpent.plans.quality.anomalies import LISTING_AMOUNT_RULES
from arpent.sources.tables import require_columns

LISTING_COLUMNS = ("source", "type", *AMOUNT_COLUMNS, "localisation", "details")
GOLDEN_COLUMNS = ("source", "type", *AMOUNT_COLUMNS, "localisation")

# SQL predicates on the output of ``fill_missing_fields``.
IN_PARIS = "localisation IS NOT NULL"
HAS_ALL_AMOUNTS = (
    "(" + " AND ".join(f"{name} IS NOT NULL" for name in AMOUNT_COLUMNS) + ")"
)
IS_GOLDEN = f"{IN_PARIS} AND {HAS_ALL_AMOUNTS}"


def was_filled(amount_col: str) -> str:
    """Return a SQL predicate for rows whose amount ``fill_missing_fields`` took from free text."""
    return f"missing_{amount_col} AND {amount_col} IS NOT NULL"


def normalize(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw listings into typed rows, flagging out-of-scope property types as ``excluded``."""
    require_columns(raw_df, ("id", *LISTING_COLUMNS), "the raw adverts")
    typed_df = raw_df.withColumns(
        {
            **fields.parse_displayed_amounts(),
            "type": fields.normalize_property_type("type", "details"),
            "localisation": fields.normalize_location("localisation"),
            "details": placeholder_to_null(F.col("details")),
        }
    )
    typed_df = evaluate_once(typed_df.select("id", *LISTING_COLUMNS, *keep))
    return typed_df.withColumn("excluded", fields.is_out_of_scope("type"))


def deduplicate(normalized_df: DataFrame) -> DataFrame:
    """Return one row per distinct listing, with its minimum id and its row count as ``copies``."""
    return normalized_df.groupBy(*LISTING_COLUMNS, "excluded").agg(
        F.expr("min(id) AS id"), F.expr("count(*) AS copies")
    )


def fill_missing_fields(master_df: DataFrame) -> DataFrame:
    """Fill null amounts from free text and resolve the location to a Paris postal code or null.

    All rows are kept. ``missing_<amount>`` flags amounts that were null; ``details`` is dropped.
    """
    require_columns(master_df, ("id", *LISTING_COLUMNS), "the master adverts")
    extracted_amounts = fields.extract_amounts_from_text("details")
    filled_df = master_df.withColumns(
        {
            **{f"missing_{name}": F.isnull(name) for name in AMOUNT_COLUMNS},
            **{
                name: F.coalesce(name, extracted_amounts[name])
                for name in AMOUNT_COLUMNS
            },
            "localisation": fields.resolve_paris_postal_code("localisation"),
        }
    )
    return evaluate_once(filled_df.drop("details"))


def build_keyed_candidates(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize raw listings, fill missing fields and add the deduplication key ``advert_key``.

    The key is a SHA-256 digest of the master values. Grouping by it yields the same groups as
    ``deduplicate`` without shuffling or storing the long free-text descriptions.
    """
    dedup_key = F.expr(
        f"unhex(sha2(to_json(struct({', '.join(LISTING_COLUMNS)})), 256))"
    )
    return fill_missing_fields(
        normalize(raw_df, keep).withColumn("advert_key", dedup_key)
    )


def count_by_postal_code(raw_df: DataFrame) -> DataFrame:
    """Count distinct master and golden listings per Paris postal code (null if unresolved)."""
    listings = (
        build_keyed_candidates(raw_df)
        .where("NOT excluded")
        .selectExpr(
            "advert_key", "localisation AS code_paris", f"{IS_GOLDEN} AS is_golden"
        )
    )
    return (
        listings.distinct()
        .groupBy("code_paris")
        .agg(
            F.expr("count(*) AS master_rows"),
            F.expr("count_if(is_golden) AS golden_rows"),
        )
    )


def audit_by_source(raw_df: DataFrame) -> DataFrame:
    """Count, per source, the listings dropped at each step and the nulls filled from free text."""
    outcome = (
        F.when(F.col("excluded"), "excluded_type")
        .when(F.expr(f"NOT {IN_PARIS}"), "outside_paris")
        .when(F.expr(f"NOT {HAS_ALL_AMOUNTS}"), "incomplete")
        .when(violates_any(LISTING_AMOUNT_RULES), "anomalies")
        .otherwise("final_rows")
    )
    amount_cols = ("prix", "surface", "nb_pieces", "prix_m2")
    flags = {f"missing_{name}": f"missing_{name}" for name in amount_cols}
    flags |= {f"filled_{name}": was_filled(name) for name in amount_cols}
    classified_df = build_keyed_candidates(raw_df).select(
        "source",
        "advert_key",
        outcome.alias("fate"),
        *(
            F.expr(f"NOT excluded AND {condition} AS {flag}")
            for flag, condition in flags.items()
        ),
    )
    outcomes = ("outside_paris", "incomplete", "anomalies", "final_rows")
    agg_exprs = [
        "sum(count) AS raw_rows",
        "sum(if(fate = 'excluded_type', count, 0)) AS excluded_type",
        "sum(if(fate = 'excluded_type', 0, count - 1)) AS duplicates",
        *(f"count_if(fate = '{name}') AS {name}" for name in outcomes),
        *(f"count_if({flag}) AS {flag}" for flag in flags),
    ]
    return (
        classified_df.groupBy(*classified_df.columns)
        .count()
        .groupBy("source")
        .agg(*map(F.expr, agg_exprs))
    )
