"""Test the library's side effects on scratch directories and Spark session configuration."""

from unittest import mock

import pytest

from forgelens.scratch import Scratch, get_checkpoint_dir
from forgelens.session import default_settings
from tests.support import settings


def make_stub_session(master, named=None):
    """Create a stub SparkSession with a master URL and `named` as its configured checkpoint dir."""
    session = mock.Mock()
    session.conf.get.return_value = named
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_cleanup_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "kept.txt").touch()
    with Scratch(spark, str(tmp_path)) as scratch:
        saved_df, row_count = scratch.save_and_count(spark.range(5))
        assert saved_df.count() == row_count == 5
    assert list(tmp_path.iterdir()) == [tmp_path / "kept.txt"]


def test_configured_checkpoint_dir_is_used_unchanged():
    session = make_stub_session("yarn", named="hdfs:///checkpoints")
    assert get_checkpoint_dir(session) == "hdfs:///checkpoints"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_checkpoint_dir_is_required_outside_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))
    local_session = make_stub_session("local[2]")
    get_checkpoint_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_default_settings_respect_user_config_and_revert_on_exit(spark):
    user_set_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.minPartitionNum"
    with settings(spark, {user_set_key: "7"}):
        with default_settings(spark, {user_set_key: "1", unset_key: "1"}):
            assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == (
                "7",
                "1",
            )
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key, None)) == (
            "7",
            None,
        )
