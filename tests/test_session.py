"""Test the shared scratch directory and materialization of intermediate results."""

from types import SimpleNamespace

import pytest

from skygauge.session import materialize, new_scratch_path, get_shared_folder


def make_fake_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda *_: checkpoint_dir)
    )


def test_scratch_paths_are_unique_and_under_configured_directory():
    session = make_fake_session("yarn", "hdfs:///shared/")
    first_path = new_scratch_path(session)
    second_path = new_scratch_path(session)
    assert first_path.startswith("hdfs:///shared/skygauge-")
    assert first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_directory(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master))


def test_materialized_dataframe_is_not_recomputed(spark):
    df = materialize(
        spark.range(5).selectExpr("id", "reflect('java.lang.System', 'nanoTime')")
    )
    assert df.collect() == df.collect()
