"""Load clean sales into the stored sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.evaluation import cached
from arpent.operators.loading import (
    fingerprint,
    fits_type,
    load_batch,
    max_lengths,
    not_null,
    stored_totals,
)
from arpent.sources.store import Store

SALES_TABLE = "flat_sales"

# Length and precision limits of the table's column types, checked in addition to NOT NULL.
_TYPE_LIMITS = {
    **max_lengths({"id_mutation": 50, "code_postal": 10, "nom_commune": 100}),
    **fits_type("decimal(10, 6)", "longitude", "latitude"),
}


def load_sales(batch_df: DataFrame, store: Store) -> DataFrame:
    """Append clean sales to the table idempotently and return a load report per sale year."""
    constraints = not_null(*batch_df.columns) | _TYPE_LIMITS
    with cached(batch_df), store.transaction() as txn:
        batch_key = fingerprint(batch_df)
        existing_totals = stored_totals(
            txn, SALES_TABLE, "annee_vente", "valeur_fonciere"
        )
        result = load_batch(
            txn,
            SALES_TABLE,
            batch_df,
            batch_key,
            constraints,
            identity=batch_df.columns,
        )
    report_df = result.counts_by(
        "annee_vente", "valeur_fonciere", stored=existing_totals
    )
    total_value = F.col("valeur_fonciere").cast("double")
    return report_df.withColumn("total_value", total_value).drop("valeur_fonciere")
