"""Tests for resolving the storage paths of intermediate results."""

from unittest.mock import Mock

import pytest

from ledgerfold.workspace import (
    resolve_filesystem,
    new_temp_path,
    qualify_path,
    get_shared_folder,
)


def make_mock_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs://cluster/shared")
    assert new_temp_path(spark, "edges").startswith("hdfs://cluster/shared/edges-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs://cluster/shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn"))


def test_unqualified_path_resolves_to_default_filesystem(spark, tmp_path):
    assert (
        resolve_filesystem(qualify_path(spark, f"{tmp_path}/a b/ç/"))[1]
        == f"{tmp_path}/a b/ç"
    )
    cluster_spark = make_mock_session("yarn")
    cluster_spark.sql.return_value.first.return_value.value = "hdfs://cluster"
    assert qualify_path(cluster_spark, "/statements") == "hdfs://cluster/statements"
    assert (
        qualify_path(cluster_spark, "hdfs:///statements") == "hdfs://cluster/statements"
    )
    assert (
        qualify_path(cluster_spark, "s3a://bucket/statements/")
        == "s3a://bucket/statements"
    )
    with pytest.raises(ValueError, match="absolute path"):
        qualify_path(cluster_spark, "statements")
