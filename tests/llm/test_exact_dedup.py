"""Tests for exact deduplication, including hash collisions."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arpent.llm import exact_dedup, jobs
from arpent.llm.corpus import read_corpus_table
from arpent.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from arpent.session import get_parallelism
from arpent.sources.tables import create_small_df
from arpent.sources.workspace import stage
from arpent.sql_statements import load_statement
from tests.llm.support import (
    make_corpus,
    sort_rows,
    read_sample_table,
    count_column_scans,
)
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    capture_plan_nodes,
    collect_rows,
)

LONG_TEXT = "long " * 200_000
ROWS = [
    (5, "same"),
    (2, "same"),
    (2, "same"),
    (None, "same"),
    (3, "Same"),
    (6, None),
    (7, ""),
    (8, LONG_TEXT + "a"),
    (9, LONG_TEXT + "b"),
    (None, "alone"),
]


def test_job_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.register("documents", read_sample_table("documents"))
        expected = pa.table(connection.sql(load_statement("exact_duplicate_groups")))
    assert_same_rows(
        jobs.exact_duplicate_groups(spark, get_test_data_dir("sf0.01")), expected
    )


@pytest.mark.parametrize(
    "digest", [md5_bytes, lambda _: F.lit(b"x")], ids=["md5", "all collide"]
)
def test_groups_by_exact_content_despite_hash_collisions(spark, digest):
    groups_df = find_exact_duplicates(make_corpus(spark, ROWS), digest=digest)
    assert sort_rows(
        collect_rows(groups_df, "doc_id", "keep_id", "group_size", "kept")
    ) == [
        (2, 2, 4, True),
        (2, 2, 4, True),
        (3, 3, 1, True),
        (5, 2, 4, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (None, 2, 4, False),
        (None, None, 1, True),
    ]


@pytest.mark.parametrize(
    "digest", [md5_bytes, lambda _: F.lit(b"x")], ids=["md5", "all collide"]
)
def test_dedup_keeps_highest_priority_row_per_group(spark, digest):
    documents_df = make_corpus(spark, ROWS)
    deduped_df = drop_exact_duplicates(
        documents_df, priority=documents_df["doc_id"], digest=digest
    )
    assert_same_rows(
        deduped_df, documents_df.where("doc_id IN (3, 5, 7, 8, 9) OR text = 'alone'")
    )


def test_dedup_breaks_id_and_text_ties_using_remaining_columns(spark):
    rows = [(1, "same", "b"), (1, "same", "a"), (1, "same", "a"), (2, "same", None)]
    documents_df = create_small_df(
        spark, rows, "doc_id bigint, text string, Salt string"
    )
    assert collect_rows(drop_exact_duplicates(documents_df)) == [(1, "same", "a")]


def test_dedup_matches_duplicate_groups_and_scans_text_once(spark):
    documents_df = read_corpus_table(spark, get_test_data_dir("sf0.01"), "documents")
    deduped_df = drop_exact_duplicates(documents_df)
    expected = collect_rows(find_exact_duplicates(documents_df).where("kept"), "doc_id")
    assert sorted((row.doc_id,) for row in deduped_df.collect()) == sorted(expected)
    assert count_column_scans(deduped_df, "text") == 1


def test_skewed_group_is_distributed_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    duplicates_df = spark.range(4_000).selectExpr("id AS doc_id", "'copy' AS text")
    partition_id = F.spark_partition_id()
    counts_df = (
        find_exact_duplicates(duplicates_df)
        .groupBy(partition_id, "keep_id", "group_size")
        .count()
    )
    assert {row[1:3] for row in collect_rows(counts_df)} == {(0, 4_000)}
    assert max(row[3] for row in collect_rows(counts_df)) <= 2_000


def test_reshuffles_only_one_text_per_salt_of_skewed_group(spark, monkeypatch):
    num_salts, staged_dfs = get_parallelism(spark), []

    def spy_stage(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(exact_dedup, "stage", spy_stage)
    texts = [f"pair {i // 2}" for i in range(40)] + ["copy"] * (10 * num_salts)
    documents_df = make_corpus(spark, enumerate(texts))
    plan_nodes = capture_plan_nodes(
        spark, lambda: find_exact_duplicates(documents_df).collect()
    )
    assert (
        sum(node.startswith("Exchange") and "content#" in node for node in plan_nodes)
        == 2
    )
    (content_df,) = (df for df in staged_dfs if "content" in df.columns)
    reshuffled_rows = collect_rows(content_df.where("content IS NOT NULL"), "content")
    assert set(reshuffled_rows) == {("copy",)} and 1 < len(reshuffled_rows) <= num_salts


@pytest.mark.parametrize(
    "listed", [0, 1, 100], ids=lambda limit: f"{limit} crowded at most"
)
@pytest.mark.parametrize(
    "digest", [md5_bytes, lambda _: F.lit(b"x")], ids=["md5", "all collide"]
)
def test_large_edge_case_groups_are_correct_with_and_without_salting(
    spark, monkeypatch, digest, listed
):
    monkeypatch.setattr(exact_dedup, "_MAX_CROWDED_DIGESTS", listed)
    num_rows = 3 * get_parallelism(spark)
    duplicate_rows = [
        (None, "copy"),
        (0, "copy"),
        *((doc_id, "copy") for doc_id in range(num_rows)),
    ]
    blank_rows = [
        (doc_id, None if doc_id % 2 else "") for doc_id in range(1, num_rows + 1)
    ]
    other_rows = [(0, "alone"), (None, "pair"), (7, "pair")]
    groups_df = find_exact_duplicates(
        make_corpus(spark, duplicate_rows + blank_rows + other_rows), digest=digest
    )
    assert sort_rows(
        collect_rows(groups_df, "doc_id", "keep_id", "group_size", "kept")
    ) == sort_rows(
        [(doc_id, 0, num_rows + 2, doc_id == 0) for doc_id, _ in duplicate_rows]
        + [(doc_id, 1, num_rows, doc_id == 1) for doc_id, _ in blank_rows]
        + [(0, 0, 1, True), (None, 7, 2, False), (7, 7, 2, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
