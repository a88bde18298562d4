"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.files import resolve_hadoop_path


def _get_checkpoint_dir(spark: SparkSession) -> str:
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
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortflow-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path scoped to the current Spark application."""
    return f"{_get_checkpoint_dir(spark)}/cohortflow/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def _write_to_scratch_dir(
    rows: DataFrame, partition_by: str | None = None
) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "step")
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path), path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to a scratch directory.

    Unlike a checkpoint, the Parquet output supports column pruning and gives downstream joins accurate
    size statistics. The directory is deleted when the application exits.
    """
    materialized, path = _write_to_scratch_dir(rows, partition_by)
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the directory on context exit. Intended for long-running jobs."""
    materialized, path = _write_to_scratch_dir(rows)
    try:
        yield materialized
    finally:
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``temporary_table`` factory whose tables are all deleted on context exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary_table(rows))
