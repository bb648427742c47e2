from __future__ import annotations

from eventlake.session import new_work_dir, shared_root


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first.startswith(f"{root}/eventlake-work/job-") and first != second
