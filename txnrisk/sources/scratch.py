"""Intermediate results stored in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import run_concurrently
from txnrisk.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_INTERMEDIATES: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` directory, and configure it for `checkpoint()` if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="txnrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted when the application ends."""
    path = f"{get_checkpoint_dir(spark)}/txnrisk-{purpose}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss, allows column pruning for each reader, and gives the
    planner accurate size statistics for broadcast decisions.
    """
    path = create_scratch_dir(rows.sparkSession, purpose)
    rows.write.mode("append").parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED[materialized_df] = path
    _INTERMEDIATES.get([]).append(materialized_df)
    return materialized_df


def materialize_all(dfs: Iterable[DataFrame], purpose: str) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    first_df, *other_dfs = dfs
    get_checkpoint_dir(first_df.sparkSession)
    return run_concurrently(
        first_df.sparkSession,
        lambda df: materialize(df, purpose),
        [first_df, *other_dfs],
    )


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Raise `KeyError` for a DataFrame not from `materialize`."""
    for df in dfs:
        files.remove_temporary_folder(df.sparkSession, _MATERIALIZED.pop(df))


def materialize_result(compute: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate scratch tables it created in this thread."""
    intermediates = []
    token = _INTERMEDIATES.set(intermediates)
    try:
        result_df = compute()
    finally:
        _INTERMEDIATES.reset(token)
    materialized_df = materialize(result_df, purpose)
    release(*(df for df in intermediates if df in _MATERIALIZED))
    return materialized_df


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` to a scratch table that is deleted when the block exits."""
    materialized_df = materialize(rows, purpose)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `rows` for the duration of the block. Unlike a scratch table, this preserves partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    checkpoint_df = rows.checkpoint()
    try:
        yield checkpoint_df
    finally:
        release_checkpoint(
            rows.sparkSession.sparkContext,
            checkpoint_df._jdf.queryExecution().analyzed().rdd().id(),
        )


def materialize_shuffles(rows: DataFrame) -> DataFrame:
    """Run the shuffle stages eagerly and return the same rows, so a retried write reruns only the final stage.

    Only the shuffle files are stored, and Spark recomputes any that are lost with an executor.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    rdd_backed_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(rdd_backed_jdf, spark)


def release_checkpoint(sc: SparkContext, rdd_id: int) -> None:
    """Delete an RDD checkpoint through Spark's ContextCleaner; otherwise it would outlive the application."""
    cleaner = sc._jsc.sc().cleaner()
    if cleaner.isDefined():
        cleaner.get().doCleanCheckpoint(rdd_id)
