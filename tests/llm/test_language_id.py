"""Tests for language identification: held-out accuracy and each signal. Hosts are synthetic."""

import pytest
from pyspark.sql import functions as F

from arpent.llm import jobs, language_id
from arpent.llm.corpus import read_corpus_table
from arpent.llm.language_id import FusionConfig, identify_languages, train_text_model
from arpent.sources.tables import create_small_df
from tests.llm.support import make_corpus, sort_rows, read_sample_table
from tests.support import assert_same_rows, get_test_data_dir, collect_rows

# Two synthetic vocabularies of equal size, with one shared word.
GERMAN = "zug berg wald"
FRENCH = "oui ciel fume"
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("de-AT", f"{GERMAN} {EITHER}"),
        ("FR", f"{FRENCH} {EITHER}"),
        (None, "x"),
        ("?", "y"),
    ]
    return train_text_model(
        create_small_df(spark, rows, "lang string, text string"), F.col("lang")
    )


def test_identifies_language_of_held_out_documents(spark):
    documents_df = read_corpus_table(spark, get_test_data_dir("sf0.01"), "documents")
    trained_model = train_text_model(
        documents_df.where("doc_id % 2 = 0"), F.col("lang")
    )
    holdout_df = documents_df.where("doc_id % 2 = 1")
    predictions_df = identify_languages(
        holdout_df, trained_model, declared=F.lit(None), host=F.col("source")
    )
    correct_df = predictions_df.join(holdout_df, "doc_id").where(
        "accepted AND language = lang"
    )
    assert correct_df.count() >= 0.99 * holdout_df.count()


def test_job_covers_all_documents_and_pages(spark):
    predictions_pdf = (
        jobs.language_verdicts(spark, get_test_data_dir("sf0.01")).toArrow().to_pandas()
    )
    pages_pdf = read_sample_table("pages").to_pandas().merge(predictions_pdf)
    assert (predictions_pdf.doc_id.count(), len(pages_pdf)) == (
        len(read_sample_table("documents")),
        250,
    )
    assert (
        pages_pdf.language == pages_pdf.html.str.extract('lang="(..)"')[0]
    ).mean() >= 0.97


def test_metadata_signals_resolve_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    cases = [
        (EITHER, "fr-CA", "one.example", "fr"),
        (EITHER, "de", "two.example", "de"),
        (EITHER, None, "made-up.fr", "fr"),
        (EITHER, None, "made-up.de", "de"),
        (EITHER, None, "www.first.example", "fr"),
        (EITHER, None, "de.first.example", "de"),
        (EITHER, None, "new.first.example", "fr"),
        (EITHER, None, "new.second.example", "de"),
        (GERMAN * 3, "fr", "www.first.example", "de"),
    ]
    host_prior_rows = [(FRENCH, None, "www.first.example")] * 60
    host_prior_rows += [(GERMAN, None, "de.first.example")] * 20
    host_prior_rows += [(GERMAN, None, "WWW.Second.example")] * 40
    rows = [(doc_id, *row[:3]) for doc_id, row in enumerate(cases + host_prior_rows)]
    documents_df = create_small_df(
        spark, rows, "doc_id bigint, text string, declared string, host string"
    )
    predictions_df = identify_languages(
        documents_df, model, declared=documents_df.declared, host=documents_df.host
    )
    actual = sorted(collect_rows(predictions_df, "doc_id", "language", "accepted"))[
        : len(cases)
    ]
    assert [row[1:] for row in actual] == [(case[3], True) for case in cases]


def test_tie_resolves_to_first_language_and_is_rejected(spark, model):
    documents_df = make_corpus(spark, [(1, EITHER)])
    predictions_df = identify_languages(
        documents_df, model, declared=F.col("lang"), host=F.col("source")
    )
    assert collect_rows(predictions_df, "language", "accepted") == [("de", False)]


def test_handles_edge_cases_and_filters_by_language_allowlist(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34"),
        (4, "совсем другой язык " * 9),
        (5, FRENCH),
        (6, GERMAN),
        (6, GERMAN),
        (None, f"{FRENCH} " * 500 + f"{GERMAN} " * 50_000),
    ]
    documents_df = make_corpus(spark, rows)
    german_only_config = FusionConfig(languages=["de"])
    predictions_df = identify_languages(
        documents_df,
        model,
        declared=F.col("lang"),
        host=F.col("source"),
        fusion=german_only_config,
    )
    languages = [
        language
        for _, language in sort_rows(collect_rows(predictions_df, "doc_id", "language"))
    ]
    assert languages == ["und"] * 4 + ["fr"] + ["de"] * 3
    assert_same_rows(
        language_id.drop_rejected(documents_df, predictions_df),
        make_corpus(spark, rows[5:]),
    )


def test_extracts_text_declared_language_and_host_from_pages(spark):
    html = "<HTML Lang='fr-CA'><script>x</script><p>a &amp; b</p>"
    rows = [(1, "https://me@Site.example:80/a?b", html), (2, None, None)]
    pages_df = create_small_df(spark, rows, "page_id long, url string, html string")
    documents_df = language_id.pages_as_documents(pages_df)
    assert collect_rows(documents_df) == [
        (1, "a & b", "fr", "Site.example"),
        (2, None, "", ""),
    ]


def test_host_levels_extracts_domain_and_suffix(spark):
    expected = {
        "WWW.Shop.example.FR.": ("example.fr", "fr"),
        "news.example.co.uk": ("example.co.uk", "uk"),
        "192.0.2.7": ("192.0.2.7", ""),
        "books": ("books", ""),
        None: ("", ""),
    }
    hosts_df = create_small_df(spark, [(host,) for host in expected], "host string")
    levels_df = hosts_df.withColumns(
        language_id.host_levels(language_id.normalize_host(F.col("host")))
    )
    assert {row[0]: row[1:] for row in collect_rows(levels_df)} == expected


def test_handles_empty_training_set_and_empty_input(spark):
    signal_cols = {"declared": F.col("lang"), "host": F.col("source")}
    empty_model = train_text_model(make_corpus(spark, []), F.col("lang"))
    predictions_df = identify_languages(
        make_corpus(spark, [(1, GERMAN)]), empty_model, **signal_cols
    )
    assert collect_rows(predictions_df, "language", "accepted") == [("und", True)]
    assert identify_languages(
        make_corpus(spark, []), empty_model, **signal_cols
    ).isEmpty()
