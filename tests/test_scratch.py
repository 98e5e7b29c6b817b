"""Test that intermediate results are written to storage shared by all executors."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from airtime.scratch import materialize, new_scratch_path


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10), "numbers")
    checkpoint_uri = f"file://{spark.conf.get('spark.checkpoint.dir')}/"
    assert materialized_df.count() == 10
    assert all(path.startswith(checkpoint_uri) for path in materialized_df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "numbers")
