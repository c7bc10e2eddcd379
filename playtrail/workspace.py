"""Shared storage for checkpoints and intermediate job output.

Everything is written under the shared directory configured by ``spark.checkpoint.dir``, so
intermediate results survive executor loss.
"""

from __future__ import annotations

import functools
import io
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from playtrail.sources.files import create_file, create_session_folder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared working directory. Only local mode can fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="playtrail-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return join_path(get_shared_folder(spark), f"playtrail-{label}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet for accurate size statistics.

    Iterative jobs need this: a checkpoint inherits its plan's size estimate, which every join
    multiplies.
    """
    spark = df.sparkSession
    path = join_path(create_session_folder(spark, get_shared_folder(spark)), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    _distribute_package_once(spark.sparkContext)


@functools.cache
def _distribute_package_once(context: SparkContext) -> None:
    root = Path(__file__).parent
    if not root.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = join_path(
        create_session_folder(spark, get_shared_folder(spark)), "playtrail-tasks.zip"
    )
    create_file(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
