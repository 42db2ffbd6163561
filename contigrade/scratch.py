"""Manage the cluster's shared scratch directory, used for intermediate results and as the default output location."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Scratch paths created in the innermost active scope.
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` and set it as the session's checkpoint directory if none is set.

    Only a local session may fall back to a temporary directory. On a cluster, that directory would be
    inaccessible to other nodes and lost with its host, so the setting is required.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="contigrade-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the work directories and checkpoints created within this scope.

    DataFrames backed by them are unusable afterwards, so write persistent results to a separate directory.
    """
    created_paths = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for directory in created_paths:
            path = spark._jvm.org.apache.hadoop.fs.Path(directory)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in this context finishes, instead of waiting for garbage collection.

    Intended for DataFrames that are created within the context and evaluated only once.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def new_work_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique work directory path under the shared scratch directory."""
    work_dir = f"{ensure_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    if (created_paths := _scoped_paths.get()) is not None:
        created_paths.append(work_dir)
    return work_dir


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared scratch directory so it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (created_paths := _scoped_paths.get()) is not None:
        created_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` with :func:`checkpoint_dataframe` and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_dataframe(
        df.observe(observation, *[agg.alias(name) for name, agg in metrics.items()])
    )
    return checkpointed_df, observation.get


def checkpoint_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but write compressed Parquet, for large rows or to allow column pruning."""
    work_dir = new_work_dir(df.sparkSession, name)
    df.write.parquet(work_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(work_dir)
