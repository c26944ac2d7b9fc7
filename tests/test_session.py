"""Session helpers: shared work folders and cluster settings."""

from __future__ import annotations

from orderlens.session import new_work_path, scale_settings, shared_dir


def test_work_paths_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_work_path(spark, "job"), new_work_path(spark, "job")
    assert a.startswith(root + "/orderlens/job-") and a != b


def test_scale_settings_size_shuffles_by_cores_and_input():
    small = scale_settings(executor_cores_total=8)
    assert small["spark.sql.adaptive.enabled"] == "true"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = scale_settings(executor_cores_total=8000, input_bytes=100 * 1024**4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (200 * 1024**2)
