"""Input table schemas and related DataFrame helpers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from arpent.errors import MissingInputError

# The string columns of a yearly sale file, in file order.
SALE_RECORD_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "code_departement",
    "code_postal",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
    "nom_commune",
    "adresse_nom_voie",
)

SCHEMAS = {
    "sale_records": "".join(f"{name} string, " for name in SALE_RECORD_COLUMNS)
    + "file_year int",
    "flat_sales": """
        id bigint, id_mutation string, date_mutation date, annee_vente int, mois_vente int,
        valeur_fonciere decimal(12,2), prix_m2 decimal(10,2), surface_reelle_bati decimal(10,2),
        nombre_pieces_principales int, type_local string, code_postal string, arrondissement int,
        nom_commune string, adresse_nom_voie string,
        longitude decimal(10,6), latitude decimal(10,6)""",
    "listing_pages": "page_id bigint, source string, url string, html string",
    "scraped_listings": """
        id bigint, source string, type string, prix string, surface string, nb_pieces string,
        localisation string, details string, prix_m2 string, date_scraping timestamp_ntz""",
    "published_listings": """
        id bigint, source string, type string, prix decimal(12,2), surface decimal(10,2),
        nb_pieces int, localisation string, prix_m2 decimal(12,2), date_scraping timestamp_ntz""",
    "accounts": """
        id bigint, email string, first_name string, last_name string, role string,
        is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "prediction_history": """
        id bigint, user_id bigint, surface decimal(10,2), nb_pieces int, arrondissement int,
        predicted_price decimal(14,2), created_at timestamp_ntz""",
    "address_history": """
        id bigint, user_id bigint, address string, latitude decimal(9,6), longitude decimal(9,6),
        created_at timestamp_ntz""",
    "app_requests": """
        request_id bigint, received_at timestamp_ntz, kind string, user_id bigint,
        surface double, nombre_pieces int, arrondissement int, adresse string,
        candidates array<struct<
            id string, label string, score double, type string, housenumber string,
            street string, postcode string, city string, lon double, lat double>>,
        email string, first_name string, last_name string, role string,
        target_user_id bigint, prediction_id bigint, address_id bigint""",
    "profile_requests": """
        request_id bigint, received_at timestamp_ntz, user_id bigint, sent_fields array<string>,
        first_name string, last_name string""",
    "map_elements": """
        row_id bigint, type string, id bigint, lat double, lon double,
        center struct<lat double, lon double>, tags map<string, string>""",
    "open_data_files": """
        file_id bigint, dataset string, origin string, fetched_at timestamp_ntz, body string""",
    "api_log": "line_id bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as labels or a report, via Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for job results. Amounts are stored as exact decimals."""
    return df.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS double) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``MissingInputError`` listing all required columns missing from ``df``, if any."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingInputError(
            f"Columns missing from {dataset_name}: {', '.join(missing)}"
        )
