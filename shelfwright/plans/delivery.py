"""Send changes to a live search cluster.

Each job returns the outcome of every action. If any action fails, the job writes the failures and then raises.
Rerunning with the same work directory skips the waves of actions that already succeeded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.errors import BulkPushError
from shelfwright.operators.bulk_effects import compact_actions
from shelfwright.operators.bulk_lines import (
    filter_complete_actions,
    get_unmatched_lines,
    pair_lines,
)
from shelfwright.operators.changes import build_run_change_set
from shelfwright.operators.scoping import Scope
from shelfwright.schemas import INDEX_NAME
from shelfwright.sinks.bulk_client import BulkClient
from shelfwright.sinks.payload_files import read_change_set
from shelfwright.sinks.search_cluster import change_set_to_actions, push_actions
from shelfwright.sources.staging import read_staging
from shelfwright.sources.tables import read_table
from shelfwright.storage.scratch import leaves_no_scratch, materialize
from shelfwright.storage.workspace import Workspace


@leaves_no_scratch
def search_cluster_sync(
    spark: SparkSession,
    data_dir: str,
    client: BulkClient,
    public_id: str | None = None,
    version: str | None = None,
    index_name: str = INDEX_NAME,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the change set for all files, one public id or one release, and send it to the cluster."""
    scope = Scope.parse(public_id, version)
    changes = build_run_change_set(read_staging(spark, data_dir), scope)
    return _deliver(
        change_set_to_actions(changes, index_name), client, Workspace(spark, work_dir)
    )


@leaves_no_scratch
def change_set_push(
    spark: SparkSession,
    payload_dir: str,
    client: BulkClient,
    index_name: str = INDEX_NAME,
    work_dir: str | None = None,
) -> DataFrame:
    """Send an exported change set to the given index on the cluster."""
    changes = read_change_set(spark, payload_dir)
    return _deliver(
        change_set_to_actions(changes, index_name), client, Workspace(spark, work_dir)
    )


@leaves_no_scratch
def search_cluster_push(
    spark: SparkSession, data_dir: str, client: BulkClient, work_dir: str | None = None
) -> DataFrame:
    """Send the logged payloads of all indexes to the cluster, producing the same state as an in-order replay.

    Actions are sent exactly as logged, unless fully superseded by a later one. Malformed lines are quarantined.
    """
    workspace = Workspace(spark, work_dir)
    pairs = materialize(pair_lines(read_table(spark, data_dir, "bulk_line")))
    workspace.quarantine("bulk_line").replace(get_unmatched_lines(pairs))
    return _deliver(compact_actions(filter_complete_actions(pairs)), client, workspace)


def _deliver(actions: DataFrame, client: BulkClient, workspace: Workspace) -> DataFrame:
    outcomes = workspace.table("push_outcomes")
    failures = workspace.table("failed_actions")
    push_actions(actions, client, outcomes)
    results = outcomes.read().withColumn("failed", F.col("error").isNotNull())
    failures.replace(results.where("failed"))
    if n_failed := failures.read().count():
        raise BulkPushError(
            f"{n_failed} actions did not reach the search cluster; they are listed in {failures.path}"
        )
    return results
