"""Materialize intermediate results in the cluster's shared checkpoint directory.

A staged result survives executor loss, is computed only once, and has a known size, so Spark can
choose a join strategy from its actual size rather than an estimate.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardstar.runtime.files import Location, OwnedDirectory


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardstar-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> OwnedDirectory:
    """Create a shared scratch directory that is deleted when the application exits."""
    directory = Location(spark, shared_root(spark)).new_folder(f"wardstar-{purpose}")
    directory.remove_on_exit()
    return directory


def stage(df: DataFrame, directory: Location | None = None) -> DataFrame:
    """Write `df` under `directory` (default: a new scratch directory) and read it back."""
    directory = directory or create_scratch_dir(df.sparkSession, "stage")
    path = f"{directory.uri}/{uuid4().hex}"
    df.write.parquet(path)
    return directory.spark.read.schema(df.schema).parquet(path)
