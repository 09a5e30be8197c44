import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from termheft.session import default_settings, derive_session, run_concurrently
from termheft.sources.filesystem import ManagedFolder
from termheft.sources.scratch import get_checkpoint_root, materialize, scratch_block


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert get_first_input_file(df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_block_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outside")
    with scratch_block(spark):
        [inner_df] = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inside")
        )
        assert get_first_input_file(inner_df).exists()
    assert not get_first_input_file(inner_df).exists()
    assert outer_df.count() == 3


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert (
        Path(get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))).parent
        == tmp_path
    )


def test_derived_session_inherits_settings_without_modifying_parent(spark):
    inherited_key = "spark.sql.session.timeZone"
    overridden_key = "spark.sql.shuffle.partitions"
    derived_session = derive_session(spark, {overridden_key: "2"})
    assert (
        derived_session.conf.get(inherited_key),
        derived_session.conf.get(overridden_key),
    ) == ("UTC", "2")
    assert spark.conf.get(overridden_key) == "8"


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key) == "0"
