"""Session helpers: work folders."""

from __future__ import annotations

from pickwise.session import checkpoint_root, new_work_dir


def test_work_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
