from pathlib import Path
from unittest.mock import Mock

import pytest

from quayside.frames import cached
from quayside.tables.workspace import shared_folder
from tests.support import get_physical_plan


def mock_cluster_session(conf):
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(sparkContext=spark_context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///x/"}))
        == "hdfs:///x"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_remove_rejects_workspace_root_and_external_paths(workspace, tmp_path):
    for path in (str(tmp_path), workspace.root, workspace.path("../elsewhere")):
        with pytest.raises(PermissionError):
            workspace.remove(path)
    assert Path(tmp_path).exists()


def test_identical_plans_are_cached_independently(spark):
    with cached(spark.range(3)) as outer_df:
        with cached(spark.range(3)) as inner_df:
            assert inner_df.columns == ["id"]
        assert "InMemoryTableScan" in get_physical_plan(outer_df.select("id"))
    assert "InMemoryTableScan" not in get_physical_plan(outer_df.select("id"))
