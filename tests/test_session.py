from types import SimpleNamespace

import pytest

from quarterbook.session import default_settings, scratch_folder


def make_stub_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_folders_are_unique_and_under_checkpoint_directory():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    first = scratch_folder(session, "edges")
    second = scratch_folder(session, "edges")
    assert first != second
    assert first.startswith("hdfs:///scratch/edges-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_directory_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session(master, {}), "edges")


def test_default_settings_preserve_user_config_and_revert_on_exit(spark):
    session = spark.newSession()
    configured_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.openCostInBytes"
    session.conf.set(configured_key, "1g")
    with default_settings(session):
        assert session.conf.get(configured_key) == "1g"
        assert session.conf.get(unset_key, None) is not None
    assert session.conf.get(configured_key) == "1g"
    assert session.conf.get(unset_key, None) is None


def test_default_settings_apply_until_last_context_exits(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    first_context = default_settings(session)
    second_context = default_settings(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(key) == "true"
    assert session.conf.get(key) == "false"
