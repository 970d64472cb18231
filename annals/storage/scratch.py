"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from annals.session import default_setting
from annals.storage.locations import Location, TempLocation

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Makes Spark delete a plan's shuffle files as soon as its result is written.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_checkpoint_folders: WeakKeyDictionary[DataFrame, TempLocation] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> Location:
    """This application's folder below ``spark.checkpoint.dir``.

    Where the setting is missing, a local session falls back on a temporary folder. A cluster does not,
    because its executors could not see that folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="annals-"))
    return Location(spark, sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location under the scratch root."""
    return get_scratch_root(spark) / f"{prefix}_{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_scratch_root(rows.sparkSession)
    with default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return rows.select("*").checkpoint()


def scratch_table(rows: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, then delete the scratch table passed as ``replaces``, if any.

    Use this instead of :func:`checkpoint` in iterative algorithms. A checkpoint retains the optimizer's size
    estimate, and joins multiply estimates, so in a loop the estimate soon has millions of digits and planning
    stalls. Parquet files report their actual size.
    """
    folder = TempLocation(
        rows.sparkSession, new_scratch_folder(rows.sparkSession, "table")
    )
    with default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(str(folder))
    if replaces is not None:
        _checkpoint_folders.pop(replaces).remove()
    scratch_df = rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
    _checkpoint_folders[scratch_df] = folder
    return scratch_df
