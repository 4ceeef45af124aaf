"""Validate shop census documents and publish the latest valid one as a fallback snapshot."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from arpent.functions.json_values import is_object, list_at, parse_document, value_at
from arpent.sources.formats import TEXT
from arpent.sources.store import Store

SNAPSHOT = "shop_census_snapshot"


def validate_documents(files: DataFrame) -> DataFrame:
    """Return ``statut`` and ``nombre_resultats`` for each census from the open-data service.

    The status is 'invalide' if the document isn't a JSON object or its results aren't an array,
    'vide' if there are no result objects, and 'ok' otherwise. ``records`` holds them as JSON text.
    """
    document = F.col("document")
    results = F.col("results")
    is_wrapped = is_object(value_at(document, "$.data"))
    entries = list_at(results, "$")
    # VARIANT reorders keys and reformats numbers, so extract the records from the raw JSON.
    results_json = F.get_json_object("body", "$.results")
    results_json = F.when(
        is_wrapped, F.get_json_object("body", "$.data.results")
    ).otherwise(results_json)
    records = F.filter(
        F.from_json(results_json, "array<string>"),
        lambda _, index: is_object(F.get(entries, index)),
    )
    status = (
        F.when(
            ~is_object(document) | (results.isNotNull() & entries.isNull()), "invalide"
        )
        .when(F.col("nombre_resultats") == 0, "vide")
        .otherwise("ok")
    )
    payload = F.when(is_wrapped, value_at(document, "$.data")).otherwise(document)
    return (
        files.where("dataset = 'shop_census' AND origin = 'open_data'")
        .withColumn("document", parse_document(F.col("body")))
        .withColumn("results", value_at(payload, "$.results"))
        .withColumn("records", records)
        .withColumn("nombre_resultats", F.expr("coalesce(array_size(records), 0L)"))
        .select(
            "file_id",
            "fetched_at",
            status.alias("statut"),
            "nombre_resultats",
            "records",
        )
    )


def publish_snapshot(documents: DataFrame, store: Store) -> Row | None:
    """Overwrite the snapshot with the latest valid document from ``validate_documents``.

    Returns a row with its ``file_id`` and ``nombre_resultats``. If no document is valid, leaves
    the existing snapshot unchanged and returns ``None``.
    """
    valid_df = documents.where("statut = 'ok'").select(
        "fetched_at", "file_id", "nombre_resultats"
    )
    latest = valid_df.orderBy(F.desc("fetched_at"), F.desc("file_id")).first()
    if latest is None:
        return None
    snapshot_json = F.format_string(
        '{"source": "open_data", "file_id": %d, "genere_le": "%s", "nombre_resultats": %d, '
        '"results": [%s]}',
        "file_id",
        F.lit(datetime.now(UTC).isoformat(timespec="seconds")),
        "nombre_resultats",
        F.array_join("records", ", "),
    )
    latest_df = documents.where(F.col("file_id") == latest.file_id)
    with store.transaction() as txn:
        txn.replace(SNAPSHOT, latest_df.select(snapshot_json.alias("value")), TEXT)
    return latest
