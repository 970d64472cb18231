"""Tests that intermediate results are written to storage shared by all executors."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from annals.storage.locations import Location
from annals.storage.scratch import (
    CHECKPOINT_SETTING,
    checkpoint,
    scratch_table,
    get_scratch_root,
)
from tests.support import list_data_files


@pytest.mark.parametrize("store", [checkpoint, scratch_table])
def test_results_are_written_to_configured_checkpoint_dir(spark, store):
    scratch_root = get_scratch_root(spark)
    assert Location(spark, spark.conf.get(CHECKPOINT_SETTING)).contains(scratch_root)
    existing_dirs = set(scratch_root.names())
    materialized_df = store(spark.range(3))
    (new_dir,) = set(scratch_root.names()) - existing_dirs
    assert list_data_files(scratch_root / new_dir) and materialized_df.count() == 3


def test_scratch_table_deletes_replaced_tables(spark):
    scratch_root = get_scratch_root(spark)
    existing_dirs = set(scratch_root.names())
    df = scratch_table(spark.range(3))
    for _ in range(2):
        df = scratch_table(df.union(df), replaces=df)
    assert len(set(scratch_root.names()) - existing_dirs) == 1 and df.count() == 12


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    unconfigured_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(unconfigured_spark)
