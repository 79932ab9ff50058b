"""Session helpers: the shared checkpoint folder and fresh run folders."""

from dimforge.session import RUNTIME_DEFAULTS, apply_defaults, checkpoint_root, fresh_folder


def test_run_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-")


def test_defaults_are_runtime_settings(spark):
    apply_defaults(spark)
    for key, value in RUNTIME_DEFAULTS.items():
        assert spark.conf.get(key) == value
