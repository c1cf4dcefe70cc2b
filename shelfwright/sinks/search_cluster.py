"""Send bulk actions to a live search cluster from parallel tasks.

Actions are hash-partitioned by document into partitions of bounded size. A *wave* has one partition per client
connection, and its outcomes are persisted before the next wave starts. A task retry resends only its partition, and a
rerun resends only the waves that did not succeed. Sending a partition is idempotent.
"""

import logging
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwright.operators.changes import ChangeSet
from shelfwright.schemas import TEXT, struct, with_fields
from shelfwright.sinks import bulk_client
from shelfwright.sinks.bulk_client import Action, BulkClient
from shelfwright.sinks.payload_files import (
    format_delete_action,
    format_update_action,
    document_to_json,
)
from shelfwright.storage.scratch import materialize_with_metrics, scratch_folder
from shelfwright.storage.table import StoredTable

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = struct(
    index_name=TEXT,
    doc_id=TEXT,
    action=TEXT,
    status=IntegerType(),
    attempts=IntegerType(),
    error=TEXT,
)

# Pickle the client by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(bulk_client)


def change_set_to_actions(changes: ChangeSet, index_name: str) -> DataFrame:
    """Convert an index run's change set to the input of ``push_actions``, with one action per document."""

    def build_actions(
        documents: DataFrame, action_type: str, text: Column
    ) -> DataFrame:
        metadata_columns = {
            "index_name": F.lit(index_name),
            "action": F.lit(action_type),
            "turn": F.lit(0),
        }
        return documents.select(
            "doc_id", F.concat(text, F.lit("\n")).alias("text")
        ).withColumns(metadata_columns)

    updates = build_actions(
        changes.surviving_updates(),
        "update",
        format_update_action(index_name, document_to_json()),
    )
    return updates.union(
        build_actions(
            changes.deletes.distinct(), "delete", format_delete_action(index_name)
        )
    )


def push_actions(
    actions: DataFrame, client: BulkClient, outcomes_table: StoredTable
) -> None:
    """Send the ``text`` of each ``action``, ordered by ``turn`` within each ``index_name`` and ``doc_id``.

    ``outcomes_table`` ends up with one row per action. If it records an incomplete push of the same actions,
    that push is resumed.
    """
    actions, totals = materialize_with_metrics(
        actions,
        size=F.sum(F.octet_length("text")),
        digest=F.bit_xor(F.xxhash64("turn", "text")),
    )
    n_waves = math.ceil(
        (totals["size"] or 0) / (client.bytes_per_task * client.connections)
    )
    fingerprint = [totals["size"], totals["digest"], n_waves]
    notes = outcomes_table.create(with_fields(OUTCOME_SCHEMA, wave=IntegerType())).notes
    is_resuming = (
        notes.get("push") == fingerprint and len(notes["finished_waves"]) < n_waves
    )
    finished = notes["finished_waves"] if is_resuming else []
    outcomes_table.replace(
        outcomes_table.read().where(F.col("wave").isin(finished)),
        push=fingerprint,
        finished_waves=finished,
    )

    partitioned_df = _materialize_by_wave(actions, n_waves)
    for wave in sorted(set(range(n_waves)) - set(finished)):
        outcomes_df = _send_actions(
            partitioned_df.where(F.col("wave") == wave), client
        ).withColumn("wave", F.lit(wave))
        outcomes_df, metrics = materialize_with_metrics(
            outcomes_df, failed=F.count("error")
        )
        finished = finished if metrics["failed"] else [*finished, wave]
        outcomes_table.append(outcomes_df, finished_waves=finished)
        log.info(
            "sent wave %d of %d; %d actions failed",
            wave + 1,
            n_waves,
            metrics["failed"],
        )


def _materialize_by_wave(actions: DataFrame, n_waves: int) -> DataFrame:
    """Materialize the actions partitioned by wave, so that each wave scans only its own actions."""
    spark = actions.sparkSession
    with_wave_df = actions.withColumn(
        "wave", F.pmod(F.xxhash64("index_name", "doc_id"), max(n_waves, 1)).cast("int")
    )
    folder = scratch_folder(spark)
    with_wave_df.hint("rebalance", "wave").write.partitionBy("wave").parquet(folder)
    return spark.read.schema(with_wave_df.schema).parquet(folder)


def _send_actions(actions: DataFrame, client: BulkClient) -> DataFrame:
    outcome_schema = to_arrow_schema(OUTCOME_SCHEMA)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for outcomes in client.send(
            Action(**row) for batch in batches for row in batch.to_pylist()
        ):
            yield pa.RecordBatch.from_pylist(
                [outcome._asdict() for outcome in outcomes], outcome_schema
            )

    partitioned_df = actions.repartition(
        client.connections, "index_name", "doc_id"
    ).sortWithinPartitions("turn")
    payloads = partitioned_df.select(
        "index_name", "doc_id", "action", F.col("text").cast("binary").alias("payload")
    )
    return payloads.mapInArrow(send_partition, OUTCOME_SCHEMA)
