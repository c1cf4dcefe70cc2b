"""Micro-batch processing with exactly-once semantics across restarts.

Spark replays a batch with the same ID if the job stopped while processing it. Each write in a handler
must therefore be idempotent, or be skipped based on the batch ID recorded in the target table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.operators.joins import force_skew_join_optimization
from shelfwright.sources.tables import stream_table
from shelfwright.storage.scratch import scratch_scope
from shelfwright.storage.table import StoredTable
from shelfwright.storage.workspace import Workspace


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. By default a job processes all available files in large batches, then stops.

    With an ``interval`` such as ``"1 minute"``, it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def stream(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Stream a table from the data folder with the configured batch size."""
        return stream_table(spark, data_dir, name, self.files_per_batch)


DEFAULT_TRIGGER = Pace()


def run_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    workspace: Workspace,
    trigger: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch. The checkpoint is stored in ``workspace`` with the stream's tables."""
    spark = stream_df.sparkSession
    force_skew_join_optimization(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{workspace.path}/progress"
    )
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = writer.outputMode(output_mode).trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table has committed a write with this ``batch_id`` or a later one."""
    return table.notes.get("batch_id", -1) >= batch_id


def append_idempotent(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Append the rows unless this batch has already been committed."""
    if not is_batch_committed(table, batch_id):
        table.append(df, batch_id=batch_id)


def add_counts_idempotent(
    table: StoredTable, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add ``increments`` to a small counts table, once per batch. Null or missing columns count as zero."""
    if not is_batch_committed(table, batch_id):
        counts = table.read().unionByName(increments, allowMissingColumns=True)
        sums = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in counts.columns
            if name not in keys
        ]
        table.replace(counts.groupBy(*keys).agg(*sums), batch_id=batch_id)


def deduplicate_across_batches(
    state_table: StoredTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return distinct rows with keys unseen in earlier batches. They are persisted, so a replay gets the same rows."""
    tagged_df = batch_df.distinct().withColumn("batch_id", F.lit(batch_id).cast("long"))
    if not is_batch_committed(state_table.create(tagged_df.schema), batch_id):
        seen_df = filter_to_batch_range(state_table, batch_df, state_table.key[0]).join(
            tagged_df, state_table.key, "left_semi"
        )
        state_table.append(
            tagged_df.join(seen_df, state_table.key, "left_anti"), batch_id=batch_id
        )
    return state_table.read().where(F.col("batch_id") == batch_id).drop("batch_id")


def filter_to_batch_range(
    history: StoredTable, batch_df: DataFrame, column: str
) -> DataFrame:
    """Return the stored rows whose ``column`` is within the batch's min/max range.

    For an ID or timestamp that increases as rows arrive, Parquet statistics let the scan skip most of the history.
    """
    if history.is_unwritten():
        return history.read()
    low, high = (batch_df.agg(agg_func(column)).scalar() for agg_func in (F.min, F.max))
    return history.read().where((F.col(column) >= low) & (F.col(column) <= high))
