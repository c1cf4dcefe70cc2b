"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfwright.storage.files import TemporaryFolder, unique_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's configured folder for intermediate data.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwright-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders and checkpoints created inside the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def leaves_no_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in its own ``scratch_scope``. The job's result must read only input and published data."""
    return scratch_scope()(job)


def scratch_folder(spark: SparkSession) -> str:
    """Return a new path in the shared folder. The innermost ``scratch_scope``, if any, deletes it on exit."""
    if (cleanup := _cleanup.get()) is None:
        return unique_folder(shared_folder(spark), "scratch")
    return cleanup.enter_context(
        TemporaryFolder(spark, shared_folder(spark), "scratch")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch Parquet and read it back, so that it is computed only once.

    This truncates the lineage, allows downstream column pruning, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_partitioned(df: DataFrame, partition_column: str) -> DataFrame:
    """Like ``materialize``, but partitioned by a column so that filters on it get partition pruning."""
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.partitionBy(partition_column).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics collected in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike ``materialize``, this preserves partitioning and ordering."""
    folder = shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    checkpointed_df = df.checkpoint()
    if (cleanup := _cleanup.get()) is not None:
        cleanup.callback(_remove_checkpoint, checkpointed_df)
    return checkpointed_df


def _remove_checkpoint(stored: DataFrame) -> None:
    """Delete the checkpoint files now, as Spark's ContextCleaner would after garbage collection."""
    sc = stored.sparkSession.sparkContext
    rdd = stored._jdf.queryExecution().analyzed().rdd()
    sc._jvm.org.apache.spark.rdd.ReliableRDDCheckpointData.cleanCheckpoint(
        sc._jsc.sc(), rdd.id()
    )
