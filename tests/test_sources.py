"""Tests for the store, file formats and shared workspace."""

import gzip
from itertools import product
from pathlib import Path

import pytest

from arpent.errors import ConcurrentWriteError, MissingInputError
from arpent.session import run_concurrently
from arpent.sources import formats, jobs, workspace
from arpent.sources.inputs import read_table
from arpent.sources.tables import create_small_df
from tests.awkward import make_account, prediction
from tests.support import assert_same_rows, deliver, local_path, collect_rows


def test_transaction_is_atomic(spark, published):
    with published().transaction() as txn:
        txn.replace("first", spark.range(1))
    with pytest.raises(InterruptedError), published().transaction() as txn:
        txn.replace("first", spark.range(2))
        txn.append("second", spark.range(3))
        txn.write_json("report.json", {})
        txn.set_mark("progress", 1)
        assert txn.read("first").count() == 2
        raise InterruptedError
    store = published()
    assert store.read("first").count() == 1
    assert list(store.locations()) == ["first"] and store.mark("progress") is None


def test_concurrent_write_conflict_leaves_store_unchanged(spark, published):
    stale_store = published()
    with published().transaction() as txn:
        txn.write_text("note.txt", "fast")
    with pytest.raises(ConcurrentWriteError), stale_store.transaction() as txn:
        txn.write_text("note.txt", "slow")
    assert published().read_text("note.txt") == "fast"


def test_store_opens_latest_version(published):
    store = published()
    for version in range(1, 12):
        with store.transaction() as txn:
            txn.set_mark("progress", version)
        assert published().mark("progress") == version


def test_partition_overwrite_preserves_other_partitions_and_old_files(spark, published):
    def overwrite_partitions(*rows) -> None:
        with published().transaction() as txn:
            txn.replace_partitions(
                "table", create_small_df(spark, rows, "n int, part int"), "part"
            )

    overwrite_partitions((1, 1), (2, 2))
    snapshot_df = published().read("table")
    replaced_dirs = published().folders("table", [2])
    overwrite_partitions((20, 2), (30, 3))
    assert sorted(collect_rows(published().read("table"))) == [(1,), (20,), (30,)]
    assert collect_rows(published().read("table", [2, 9])) == [(20,)]
    assert sorted(collect_rows(snapshot_df)) == [(1,), (2,)]
    assert published().superseded() == replaced_dirs


def test_compaction_merges_appends_and_preserves_all_rows(spark, store_dir, published):
    with pytest.raises(MissingInputError):
        jobs.store_compact(spark, store_dir)
    rows = [(1, 1), (2, 1), (2, 1), (3, 1), (4, 2)]
    for row in rows:
        with published().transaction() as txn:
            txn.append(
                "table", create_small_df(spark, [row], "n int, part int"), "part"
            )
    first_dir = published().folders("table")[0]
    jobs.store_compact(spark, store_dir)
    assert [len(published().folders("table", [partition])) for partition in (1, 2)] == [
        2,
        1,
    ]
    assert (
        published().folders("table")[0] == first_dir
        and len(published().superseded()) == 3
    )
    assert sorted(collect_rows(published().read("table", [1]))) == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]


def test_overwriting_seeded_table_does_not_modify_source_files(
    spark, data_dir, published
):
    deliver(data_dir, "accounts", [make_account(1), make_account(2)])
    original_files = {
        path: path.read_bytes() for path in Path(data_dir).rglob("part-*")
    }
    store = published().start_from(data_dir, "accounts")
    with store.transaction() as txn:
        txn.replace("accounts", store.read("accounts").where("id = 2"))
    reopened_store = published().start_from(data_dir, "accounts")
    assert collect_rows(reopened_store.read("accounts"), "id") == [(2,)]
    assert {
        path: path.read_bytes() for path in Path(data_dir).rglob("part-*")
    } == original_files
    assert reopened_store.superseded() == []


def test_store_used_as_input_falls_back_to_source_data_dir(
    spark, data_dir, store_dir, published
):
    deliver(data_dir, "accounts", [make_account(1), make_account(2)])
    deliver(data_dir, "prediction_history", [prediction(1, id=7)])
    with published().start_from(data_dir, "accounts").transaction() as txn:
        txn.replace("accounts", txn.read("accounts").where("id = 2"))
    with published().start_from(store_dir, "accounts").transaction() as txn:
        txn.set_mark("progress", 1)
    assert collect_rows(read_table(spark, store_dir, "accounts"), "id") == [(2,)]
    assert collect_rows(read_table(spark, store_dir, "prediction_history"), "id") == [
        (7,)
    ]
    assert read_table(spark, data_dir, "accounts").count() == 2


@pytest.mark.parametrize(
    "file_format", [formats.CSV, formats.SEMICOLON_CSV, formats.GZIP_CSV]
)
def test_csv_round_trip_preserves_special_characters(spark, published, file_format):
    characters = ["a", '"', "\\", "\r", "\n", " ", ",", ";", "#", "\0", "﻿", "😀"]
    texts = [
        None,
        *("".join(chars) for n in range(4) for chars in product(characters, repeat=n)),
    ]
    df = create_small_df(
        spark, zip(texts, texts, strict=True), "first string, last string"
    )
    with published().transaction() as txn:
        txn.replace("texts", df, file_format)
    assert_same_rows(published().read("texts"), df)


def test_rejects_stored_csv_with_mismatched_header(spark, published):
    with published().transaction() as txn:
        txn.replace(
            "table", create_small_df(spark, [(1, 2)], "a int, b int"), formats.CSV
        )
    (local_path(published().folders("table")[0]) / "part-extra.csv").write_text(
        "b,a\n2,1\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        published().read("table").collect()


def test_normalizes_input_csv_header(spark, tmp_path):
    path = tmp_path / "75-2021.csv.gz"
    path.write_bytes(
        gzip.compress('﻿ ID_Mutation ,"Nom"\r\n1,"a,b"\r\n2,\r\n'.encode())
    )
    df = formats.read_text_csv(spark, str(path))
    assert df.columns == ["id_mutation", "nom"]
    assert collect_rows(df) == [("1", "a,b"), ("2", None)]
    with pytest.raises(MissingInputError, match="absent.csv"):
        formats.read_text_csv(spark, str(tmp_path / "absent.csv"))


def test_scratch_dirs_are_under_configured_shared_dir(spark, configure, tmp_path):
    workspace.get_shared_dir(spark)
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({workspace.SHARED_DIR_SETTING: str(tmp_path)})
    assert local_path(workspace.get_scratch_dir(spark)).is_relative_to(tmp_path)
    assert workspace.get_scratch_dir(spark) != workspace.get_scratch_dir(spark)


def test_cluster_requires_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)


def test_staging_scope_deletes_only_its_own_files_on_exit(spark):
    unscoped_df = workspace.stage(spark.range(3))
    with workspace.staging_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: workspace.stage(spark.range(3)))
        assert workspace.get_staged_size_bytes(scoped_df) > 0
    assert (
        not local_path(scoped_df.inputFiles()[0]).exists() and unscoped_df.count() == 3
    )
