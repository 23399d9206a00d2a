"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory for intermediate data."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        # In local mode, all executors run on this machine and share its temp directory.
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory under the scratch root that is deleted when the application exits."""
    return HadoopFileSystem(spark).make_temporary_folder(
        get_scratch_root(spark), "cartlake"
    )


def temporary_scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a directory under the scratch root that is deleted when the context exits."""
    return HadoopFileSystem(spark).temporary_folder(get_scratch_root(spark), "cartlake")


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage or a new ``path`` and read them back.

    This truncates the lineage and takes a stable snapshot. Unlike a cache, the snapshot survives
    executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` within the context to avoid recomputing them across multiple writes."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
