"""Tests that intermediate results are stored in the shared directory and survive loss of the executor cache."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ringmeter.sources.scratch import (
    materialize_checkpoint,
    new_folder,
    get_scratch_dir,
)
from tests.compare import collect_tuples
from tests.rows import call, write_file


def test_checkpoint_is_read_from_shared_dir_without_recomputation(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    write_file(tmp_path / "calls.parquet", "calls", [call("a")])
    checkpointed_df = materialize_checkpoint(spark.read.parquet(str(tmp_path)))

    write_file(tmp_path / "calls.parquet", "calls", [call("b")])
    spark.catalog.clearCache()
    assert collect_tuples(checkpointed_df, "call_id") == [("a",)]
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert new_folder(spark, "work").startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
