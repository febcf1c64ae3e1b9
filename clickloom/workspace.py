"""Helpers for materializing intermediate results so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.files import get_hadoop_fs_and_path

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, using it as the checkpoint directory if unset.

    If no directory is configured, only local sessions fall back to a temporary one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="clickloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small result, such as an aggregate, to truncate its lineage."""
    if not rows.sparkSession.sparkContext.getCheckpointDir():
        get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but for large data: use Parquet for compression and pruning."""
    return _materialize_to_parquet(rows, scratch_folder(rows.sparkSession, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` variant and, on exit, delete only the tables it wrote."""
    table_dirs: list[str] = []

    def materialize_temp_table(rows: DataFrame) -> DataFrame:
        table_dirs.append(scratch_folder(spark, "table"))
        return _materialize_to_parquet(rows, table_dirs[-1])

    try:
        yield materialize_temp_table
    finally:
        for table_dir in table_dirs:
            fs, hadoop_path = get_hadoop_fs_and_path(spark, table_dir)
            fs.delete(hadoop_path, True)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse until the context exits. Lost blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count the session is sized for, even if few executors are allocated."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if spark.sparkContext.master.startswith("local[")
        else max(cores, shuffle_partitions)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an under-partitioned scan across all cores before expensive per-row work.

    A scan with enough partitions is returned unchanged, which avoids shuffling large inputs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() >= cores else df.repartition(cores)
