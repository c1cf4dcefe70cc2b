"""Jobs that process the indexer's logs: incoming requests and outgoing bulk payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.nested import flatten
from shelfwright.functions.values import create_literal_df
from shelfwright.operators.bulk_effects import apply_effects, compute_net_effects
from shelfwright.operators.bulk_lines import (
    ACTION_ORDER,
    filter_complete_actions,
    get_unmatched_lines,
    pair_lines,
)
from shelfwright.operators.bulk_packing import build_chunk_payloads, assign_chunks
from shelfwright.operators.joins import flag_matches, skew_join
from shelfwright.operators.ordering import sequence_groups
from shelfwright.operators.requests import route_requests
from shelfwright.schemas import ID, INDEX_NAME, TEXT, struct
from shelfwright.session import run_concurrently
from shelfwright.sources.tables import read_table
from shelfwright.storage.indexes import create_index
from shelfwright.storage.scratch import leaves_no_scratch, materialize
from shelfwright.storage.workspace import Workspace, read_index

APPLIED_INDEXES = "applied_indexes"


def request_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged request to its route, and validate its HTTP method and argument."""
    requests = (
        read_table(spark, data_dir, "index_request").drop("received_at").distinct()
    )
    return route_requests(requests).select(
        "request_id", "route", "argument", "status", "version_number"
    )


@leaves_no_scratch
def bulk_log_parse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write complete actions to a table, quarantine the remaining lines, and return each line's classification."""
    workspace = Workspace(spark, work_dir)
    actions_table = workspace.table("bulk_actions")
    quarantine = workspace.quarantine("bulk_line")
    pairs = materialize(_read_logged_line_pairs(spark, data_dir))
    run_concurrently(
        spark,
        lambda: actions_table.replace(filter_complete_actions(pairs)),
        lambda: quarantine.replace(get_unmatched_lines(pairs)),
    )
    actions = actions_table.read()
    unmatched_lines = quarantine.read().select(
        "request_id", "line_no", "kind", "index_name", "doc_id", "doc_fields"
    )
    action_lines = actions.selectExpr(
        "request_id", "line_no", "action", "index_name", "doc_id", "NULL"
    )
    document_lines = actions.where(F.col("action") == "update").selectExpr(
        "request_id", "line_no + 1", "'document'", "index_name", "doc_id", "doc_fields"
    )
    return unmatched_lines.union(action_lines).union(document_lines)


@leaves_no_scratch
def bulk_log_apply(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the logged updates and deletes to the index, with the same result as a sequential replay."""
    workspace = Workspace(spark, work_dir)
    index = workspace.working_index(data_dir)
    documents = index.read()
    pairs = materialize(_read_logged_line_pairs(spark, data_dir))
    effects = compute_net_effects(
        filter_complete_actions(pairs, INDEX_NAME), documents.schema
    )
    run_concurrently(
        spark,
        lambda: workspace.quarantine("bulk_line").replace(get_unmatched_lines(pairs)),
        lambda: index.replace(apply_effects(documents, effects)),
    )
    return flatten(index.read())


@leaves_no_scratch
def bulk_log_apply_all(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the log to the main index and every other index it updates, and return their document counts.

    An update creates a missing index, initially empty and with the main index's mapping; deletes alone do not.
    """
    workspace = Workspace(spark, work_dir)
    main_index = workspace.working_index(data_dir)
    counts = []
    pairs = materialize(_read_logged_line_pairs(spark, data_dir))
    workspace.quarantine("bulk_line").replace(get_unmatched_lines(pairs))
    updated_indexes = (
        filter_complete_actions(pairs)
        .where(F.col("action") == "update")
        .select("index_name")
        .distinct()
    )
    for name in sorted(
        {INDEX_NAME, *(row.index_name for row in updated_indexes.collect())}
    ):
        index = (
            main_index
            if name == INDEX_NAME
            else create_index(workspace, name, main_index.read().schema)
        )
        documents = index.read()
        index.replace(
            apply_effects(
                documents,
                compute_net_effects(
                    filter_complete_actions(pairs, name), documents.schema
                ),
            )
        )
        counts.append({"index_name": name, "n_documents": index.read().count()})
    counts_table = workspace.table(APPLIED_INDEXES)
    counts_table.replace(
        create_literal_df(spark, counts, struct(index_name=TEXT, n_documents=ID))
    )
    return counts_table.read()


def bulk_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest action per index and document, with update and delete counts."""
    actions = materialize(
        filter_complete_actions(_read_logged_line_pairs(spark, data_dir)).select(
            F.struct("index_name", "doc_id").alias("target"),
            F.struct(*ACTION_ORDER, "action").alias("entry"),
        )
    )
    entry = F.col("entry")
    last_delete = F.col("last_delete")
    is_update = entry["action"] == "update"
    last_deletes = (
        actions.where(~is_update)
        .groupBy("target")
        .agg(F.max(entry).alias("last_delete"))
    )
    count_conditions = {
        "n_updates": is_update,
        "n_deletes": ~is_update,
        "updates_since_delete": last_delete.isNull() | (entry > last_delete),
    }
    return (
        skew_join(actions, last_deletes, "target", "left")
        .groupBy("target.doc_id", "target.index_name")
        .agg(
            F.max(entry).alias("last"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .select(
            "index_name",
            "doc_id",
            F.col("last.action").alias("last_action"),
            "last.request_id",
            "last.line_no",
            "last.sent_at",
            *count_conditions,
        )
    )


def bulk_item_results(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Build an audit trail with each action's outcome and the time the next action superseded it."""
    actions = filter_complete_actions(
        _read_logged_line_pairs(spark, data_dir), INDEX_NAME
    )
    actions = materialize(actions.select(*ACTION_ORDER, "doc_id", "action"))
    audit_trail = sequence_groups(
        actions, "doc_id", ACTION_ORDER, carry=["action", "sent_at"]
    )
    doc_existed = F.coalesce(F.col("previous.action") == "update", "is_stored")
    outcome = (
        F.when(
            F.col("action") == "update",
            F.when(doc_existed, "updated").otherwise("created"),
        )
        .when(doc_existed, "deleted")
        .otherwise("not_found")
    )
    return flag_matches(
        audit_trail, read_index(spark, data_dir, index_dir), "doc_id", "is_stored"
    ).select(
        "request_id",
        "line_no",
        "doc_id",
        "sent_at",
        outcome.alias("outcome"),
        F.col("position").alias("action_no"),
        F.col("next.sent_at").alias("superseded_at"),
    )


def bulk_request_packing(
    spark: SparkSession,
    data_dir: str,
    max_bytes: int = 100_000,
    work_dir: str | None = None,
) -> DataFrame:
    """Repack the logged actions into size-limited payloads, and return each action's chunk assignment.

    Each payload is stored as a table row, since one file per payload would create too many small files at scale.
    """
    actions = materialize(
        filter_complete_actions(
            _read_logged_line_pairs(spark, data_dir), INDEX_NAME
        ).drop("doc_fields")
    )
    chunk_assignments = assign_chunks(actions, max_bytes)
    Workspace(spark, work_dir).table("bulk_chunks").replace(
        build_chunk_payloads(actions, chunk_assignments)
    )
    return chunk_assignments


def _read_logged_line_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_lines(read_table(spark, data_dir, "bulk_line"))
