"""Where jobs write: the shared folder setting and fresh run folders."""

from __future__ import annotations

from sheetlake.session import local_path, run_dir, shared_root


def test_lake_dir_setting_wins_and_run_folders_are_fresh(spark):
    root = spark.conf.get("sheetlake.lake.dir")
    assert shared_root(spark) == root.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/sheetlake/job/") and second.startswith(f"{root}/sheetlake/job/")


def test_checkpoint_folder_is_used_without_the_lake_setting(spark):
    saved = spark.conf.get("sheetlake.lake.dir")
    try:
        spark.conf.unset("sheetlake.lake.dir")
        checkpoint = spark.conf.get("spark.checkpoint.dir", None) or \
            spark.sparkContext.getCheckpointDir()
        assert shared_root(spark) == checkpoint.rstrip("/")
    finally:
        spark.conf.set("sheetlake.lake.dir", saved)


def test_local_paths_drop_the_file_scheme():
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"
