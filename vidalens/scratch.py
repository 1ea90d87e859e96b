"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vidalens.files import Files


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a folder that goes with it.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = f"{tempfile.gettempdir()}/vidalens-{uuid4().hex}"
        Files(spark, scratch_dir).make_temporary_folder(scratch_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch subdirectory that is removed when the application exits."""
    temp_dir = new_scratch_path(spark, prefix)
    Files(spark, temp_dir).make_temporary_folder(temp_dir)
    return temp_dir


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint an aggregate so that reusing it does not rescan its source."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(
    frame: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a large or iterative result as a Parquet table kept until the application exits.

    Unlike a checkpoint, the table is compressed and columnar, and has accurate size statistics.
    """
    spark = frame.sparkSession
    table_dir = create_temp_folder(spark, "table")
    frame.write.parquet(
        table_dir, mode="append", partitionBy=list(partition_by) or None
    )
    return spark.read.schema(frame.schema).parquet(table_dir)
