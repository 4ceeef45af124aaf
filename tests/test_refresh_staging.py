"""Test that a model refresh does not stage a copy of the descriptive sales columns."""

from arpent.plans.pricing import refresh
from arpent.sources.workspace import stage, get_staged_size_bytes


def test_refresh_staged_size_does_not_grow_with_text_columns(
    spark, published, monkeypatch
):
    staged_sizes = []

    def spy_stage(df):
        staged_df = stage(df)
        staged_sizes.append(get_staged_size_bytes(staged_df))
        return staged_df

    monkeypatch.setattr(refresh, "stage", spy_stage)
    # Synthetic sales that differ only by a 128-character street name.
    sales_df = spark.range(0, 2_000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS adresse_nom_voie",
        "40D AS surface_reelle_bati",
        "2 AS nombre_pieces_principales",
        "11 AS arrondissement",
        "400000D AS valeur_fonciere",
    )
    result = refresh.refresh_model(
        sales_df, published(), 2_000, 0.8, continue_on_error=False
    )
    assert (result["lignes_propres"], result["failed_checks"]) == (
        2_000,
        ["all_districts"],
    )
    assert 0 < sum(staged_sizes) < 2_000 * 16
