import pytest

from tallyhouse.storage.scratch import (
    SHARED_FOLDER_CONF_KEY,
    materialize,
    materialized,
    create_scratch_folder,
)


@pytest.fixture
def shared_folder(spark, monkeypatch):
    """Return a function that patches the session's shared folder config to a path or ``None``."""
    original_get = spark.conf.get

    def set_shared_folder(folder):
        def patched_get(key, *default):
            return (
                folder if key == SHARED_FOLDER_CONF_KEY else original_get(key, *default)
            )

        monkeypatch.setattr(spark.conf, "get", patched_get)

    return set_shared_folder


def test_scratch_tables_use_shared_folder_and_only_temporary_tables_are_removed(
    spark, shared_folder, tmp_path
):
    shared_folder(str(tmp_path))
    retained_df = materialize(spark.range(3), "lasting")
    with materialized(spark.range(5), "passing") as temp_df:
        assert temp_df.count() == 5
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["lasting"]
    assert retained_df.count() == 3


def test_local_mode_needs_no_config_and_leaves_checkpoint_dir_unchanged(
    spark, shared_folder
):
    shared_folder(None)
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert materialize(spark.range(3), "local").count() == 3
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(
    spark, shared_folder, monkeypatch, master
):
    shared_folder(None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF_KEY):
        create_scratch_folder(spark, "anything")
