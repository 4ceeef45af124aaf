"""Clean raw sale records into typed, validated sales of Paris flats."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.parsing import parse_dot_decimal, parse_iso_date
from arpent.functions.text import null_token_to_null
from arpent.operators.combine import union_by_name
from arpent.operators.evaluation import cached, evaluate_once, observed
from arpent.sources.formats import CSV, read_text_csv
from arpent.sources.store import Store
from arpent.sources.tables import SCHEMAS, create_small_df

YEARLY_SALES = "clean_sales_by_file"
CLEAN_SALES = "clean_sales"
CLEANING_REPORT = "clean_sales_report.json"

IN_SCOPE_FILTER = "code_departement = '75' AND nature_mutation = 'Vente' AND type_local = 'Appartement'"

# Conditions a valid sale must meet, keyed by drop reason. Order matters: a dropped record is
# attributed to the first rule it fails. All ranges are inclusive.
_VALIDATION_RULES = {
    "unreadable": """
        valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL
        AND nombre_pieces_principales > 0""",
    "unlocated": "longitude IS NOT NULL AND latitude IS NOT NULL",
    "outside_paris": "startswith(code_postal, '75')",
    "implausible": """
        valeur_fonciere BETWEEN 50000 AND 5000000 AND surface_reelle_bati BETWEEN 9 AND 300
        AND prix_m2 BETWEEN 3000 AND 25000""",
}

_NUMERIC_COLUMNS = (
    "valeur_fonciere",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "code_postal",
    "longitude",
    "latitude",
)
_STRING_COLUMNS = ("id_mutation", "nom_commune", "adresse_nom_voie")


def read_yearly_files(
    spark: SparkSession, paths_by_year: Mapping[int, str]
) -> DataFrame:
    """Read and union the yearly CSV files, filling missing columns with nulls."""
    yearly_dfs = (
        read_text_csv(spark, path).withColumn("file_year", F.lit(year))
        for year, path in paths_by_year.items()
    )
    return union_by_name(
        [create_small_df(spark, [], SCHEMAS["sale_records"]), *yearly_dfs]
    )


def _cast_records(raw_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse numbers and dates and add the price per square metre. Malformed values become null."""
    typed_df = raw_df.select(
        parse_iso_date(F.col("date_mutation")).alias("date_mutation"),
        *(parse_dot_decimal(F.col(name)).alias(name) for name in _NUMERIC_COLUMNS),
        *(null_token_to_null(F.col(name)).alias(name) for name in _STRING_COLUMNS),
        "type_local",
        *keep,
    )
    derived_columns = {
        "prix_m2": F.expr("try_divide(valeur_fonciere, surface_reelle_bati)"),
        "code_postal": F.expr("CAST(try_cast(code_postal AS bigint) AS string)"),
    }
    return evaluate_once(typed_df).withColumns(derived_columns)


def extract_flat_sales(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the typed flat sales that pass validation, without deduplicating.

    Sales with a malformed date are kept with a null date. ``keep`` lists passthrough columns.
    """
    valid_df = _cast_records(raw_df.where(IN_SCOPE_FILTER), keep).where(
        " AND ".join(_VALIDATION_RULES.values())
    )
    return valid_df.selectExpr(
        "id_mutation",
        "date_mutation",
        "year(date_mutation) AS annee_vente",
        "month(date_mutation) AS mois_vente",
        "valeur_fonciere",
        "prix_m2",
        "surface_reelle_bati",
        "try_cast(nombre_pieces_principales AS int) AS nombre_pieces_principales",
        "type_local",
        "code_postal",
        "CAST(right(code_postal, 2) AS int) AS arrondissement",
        "nom_commune",
        "adresse_nom_voie",
        "longitude",
        "latitude",
        *keep,
    )


def count_drop_reasons(raw_df: DataFrame) -> DataFrame:
    """Count records per file year by their first drop reason, or as ``kept`` if they are valid.

    Duplicates are included, so the counts by outcome add up to the year's ``records``.
    """
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in {
            "out_of_scope": "in_scope",
            **_VALIDATION_RULES,
        }.items()
    )
    typed_df = _cast_records(
        raw_df.withColumn("in_scope", F.expr(IN_SCOPE_FILTER)),
        ["file_year", "in_scope"],
    )
    outcomes = ("out_of_scope", *_VALIDATION_RULES, "kept")
    agg_exprs = [
        "count(*) AS records",
        *(f"count_if(fate = '{outcome}') AS {outcome}" for outcome in outcomes),
        "count_if(fate = 'kept' AND date_mutation IS NULL) AS kept_undated",
    ]
    outcome = F.expr(f"CASE {when_clauses} ELSE 'kept' END")
    return (
        typed_df.withColumn("fate", outcome)
        .groupBy("file_year")
        .agg(*map(F.expr, agg_exprs))
    )


def _deduplicate_sales(raw_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return distinct valid sales, with ``file_years`` listing the source years of each."""
    sales_df = extract_flat_sales(raw_df, keep=["file_year"])
    year_arrays = (
        F.expr(f"if(bool_or(file_year = {year}), array({year}), array())")
        for year in years
    )
    file_years = F.concat(F.array().cast("array<int>"), *year_arrays).alias(
        "file_years"
    )
    return sales_df.groupBy(*sales_df.drop("file_year").columns).agg(file_years)


def publish_clean_sales(raw_df: DataFrame, years: Iterable[int], store: Store) -> None:
    """Overwrite the yearly and combined clean sales tables and write a row count report.

    A single shuffle deduplicates both outputs. A sale found in two files appears under both file
    years, but only once in the combined table.
    """
    years = sorted(years)
    count_exprs = {
        str(year): F.count_if(F.array_contains("file_years", year)) for year in years
    }
    with cached(
        _deduplicate_sales(raw_df, years)
    ) as sales_df, store.transaction() as txn:
        yearly_df = sales_df.withColumn("file_year", F.explode("file_years")).drop(
            "file_years"
        )
        combined_df, observation = observed(sales_df, total=F.count("*"), **count_exprs)
        # Write sequentially: the first write populates the cache, whereas concurrent writes
        # would each try to populate it.
        txn.replace(CLEAN_SALES, combined_df.drop("file_years"), CSV)
        txn.replace(YEARLY_SALES, yearly_df, CSV, partition_by="file_year")
        row_counts = observation.get
        report = {"lignes_par_annee": {year: row_counts[year] for year in count_exprs}}
        txn.write_json(CLEANING_REPORT, report | {"lignes_total": row_counts["total"]})
