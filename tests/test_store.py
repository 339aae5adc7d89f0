"""Test that commits are atomic and compaction preserves table contents."""

from types import SimpleNamespace

import pytest
from raillake.runtime import new_scratch_folder, settings
from raillake.sources import store as store_module
from raillake.sources.store import Store
from tests.support import stop, collect_sorted_tuples


def test_interrupted_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.commit("2026-06-02T03:00") as commit:
        commit.replace("numbers", spark.range(5))
        stop()
    assert collect_sorted_tuples(store.read("numbers")) == [(0,), (1,)]
    assert not store.has_run("2026-06-02T03:00")

    old_snapshot = store.snapshot()
    with store.commit("2026-06-02T03:00") as commit:
        commit.replace("numbers", spark.range(1))
    assert store.has_run("2026-06-02T03:00")
    assert (old_snapshot.read("numbers").count(), store.read("numbers").count()) == (
        2,
        1,
    )
    unused = store.unused_folders()
    assert (
        len(unused) == 2
        and old_snapshot.folder("numbers") in unused
        and commit.folder("numbers") not in unused
    )


def test_concurrent_commit_is_rejected(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another job"), Store(
        spark, tmp_path
    ).commit():
        Store(spark, tmp_path).replace("numbers", spark.range(1))


def test_missing_table_and_schema_mismatch_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="numbers"):
        Store(spark, tmp_path).read("numbers")
    with pytest.raises(ValueError, match="numbers holds"), Store(
        spark, tmp_path
    ).commit() as commit:
        commit.append("numbers", spark.range(1))
        commit.append("numbers", spark.range(1).toDF("other"))


def test_compaction_preserves_all_appends_and_latest_upserts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    store = Store(spark, tmp_path)
    for batch_id in range(5):
        batch_df = spark.sql(f"select {batch_id} as batch, {batch_id % 3} as key")
        with store.commit() as commit:
            commit.append("log", batch_df)
            commit.upsert("state", batch_df, ["key"])
    snapshot = store.snapshot()
    assert list(snapshot.entries["log"].folders.values()) == [4, 1]
    assert collect_sorted_tuples(snapshot.read("log"), "batch") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(snapshot.read("state")) == [(2, 2), (3, 0), (4, 1)]
    assert collect_sorted_tuples(
        snapshot.read("state", matching=spark.sql("select 1 as key"))
    ) == [(4, 1)]


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        first = new_scratch_folder(spark, "job")
        second = new_scratch_folder(spark, "job")
    assert first.startswith(f"{tmp_path}/job-") and first != second


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(cluster_session, "job")
