"""Rule-based anomaly detection, reporting and cleanup for stored sales and listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.errors import ArpentError
from arpent.operators.loading import reserve_ids
from arpent.operators.rules import (
    violates_any,
    count_violations,
    out_of_range,
    violations,
)
from arpent.session import run_concurrently
from arpent.sources.store import Store
from arpent.sources.tables import cast_decimals_to_double, create_small_df


def _implausible_rooms_condition(area_col: str, rooms_col: str) -> str:
    """Match no rooms, or under 8 or over 80 sq m per room. Multiplying keeps the bounds exact."""
    return f"({rooms_col} <= 0 OR {area_col} < 8L * {rooms_col} OR {area_col} > 80L * {rooms_col})"


SALE_RULES = {
    "prix_m2_aberrant": out_of_range("prix_m2", 2_000, 40_000),
    "surface_aberrante": out_of_range("surface_reelle_bati", 9, 300),
    "prix_total_aberrant": out_of_range("valeur_fonciere", 50_000, 5_000_000),
    "Nombre de pièces incohérent": _implausible_rooms_condition(
        "surface_reelle_bati", "nombre_pieces_principales"
    ),
    "coordonnees_manquantes": "latitude IS NULL OR longitude IS NULL",
    "coordonnees_hors_paris": (
        f"{out_of_range('latitude', 48.80, 48.90)} OR {out_of_range('longitude', 2.20, 2.45)}"
    ),
}

LISTING_AMOUNT_RULES = {
    "prix_aberrant": out_of_range("prix", 50_000, 10_000_000),
    "surface_aberrante": out_of_range("surface", 9, 500),
    "prix_m2_aberrant": out_of_range("prix_m2", 2_000, 50_000),
    "pieces_incoherentes": _implausible_rooms_condition("surface", "nb_pieces"),
}
LISTING_RULES = {
    **LISTING_AMOUNT_RULES,
    "localisation_invalide": "localisation IS NULL OR length(localisation) < 3",
}


def find_sale_anomalies(sales: DataFrame) -> DataFrame:
    """Return one row per sale and violated rule, with the columns needed to review it."""
    return cast_decimals_to_double(
        violations(sales, SALE_RULES, "type_anomalie")
    ).selectExpr(
        "id",
        "type_anomalie",
        "id_mutation",
        "valeur_fonciere",
        "prix_m2",
        "surface_reelle_bati",
        "try_divide(surface_reelle_bati, nombre_pieces_principales) AS surface_par_piece",
        "latitude",
        "longitude",
    )


def find_listing_anomalies(listings: DataFrame) -> DataFrame:
    """Return one row per listing and violated rule, with the columns needed to review it."""
    return cast_decimals_to_double(
        violations(listings, LISTING_RULES, "type_anomalie")
    ).selectExpr(
        "id",
        "type_anomalie",
        "source",
        "prix",
        "surface",
        "prix_m2",
        "nb_pieces",
        "localisation",
        "try_divide(surface, nb_pieces) AS surface_par_piece",
    )


def count_sale_anomalies(sales: DataFrame) -> DataFrame:
    """Count the sales that violate each rule."""
    counts = count_violations(sales, SALE_RULES)
    return counts.select(
        F.col("rule").alias("type_anomalie"), F.col("violations").alias("total")
    )


def delete_anomalous_listings(store: Store, table: str) -> DataFrame:
    """Delete listings that violate any rule and report counts as if the rules ran sequentially.

    The new table is committed only if its row count matches the report's remaining count.
    """
    listings = store.read(table)
    counts = count_violations(listings, LISTING_RULES).drop("first_id")
    with store.transaction() as txn:
        reserve_ids(txn, table)
        rule_counts, _ = run_concurrently(
            store.spark,
            counts.collect,
            lambda: txn.replace(table, listings.where(~violates_any(LISTING_RULES))),
        )
        report, remaining = [], rule_counts[0].checked
        for row in sorted(rule_counts):
            remaining -= row.first_violations
            report.append(
                (
                    row.position,
                    row.rule,
                    row.violations,
                    row.first_violations,
                    remaining,
                )
            )
        if (written := txn.read(table).count()) != remaining:
            raise ArpentError(
                f"Expected {remaining} adverts to remain, but {written} were written"
            )
    return create_small_df(
        store.spark,
        report,
        """position int, type_anomalie string, total bigint, lignes_supprimees bigint,
        lignes_restantes bigint""",
    )
