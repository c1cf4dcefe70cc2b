"""Index recovery jobs: preview a sync, repair drift, and replay the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.nested import flatten
from shelfwright.operators.changes import build_run_change_set
from shelfwright.operators.documents import build_search_documents
from shelfwright.operators.flat import build_file_facts
from shelfwright.operators.merging import conform_to_schema
from shelfwright.operators.replay import compute_net_request_changes
from shelfwright.operators.scoping import Scope
from shelfwright.sources.staging import read_staging
from shelfwright.sources.tables import read_table
from shelfwright.storage.scratch import leaves_no_scratch, materialize
from shelfwright.storage.workspace import Workspace, read_index


def index_sync_preview(
    spark: SparkSession,
    data_dir: str,
    public_id: str | None = None,
    version: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Report the outcome of a sync for each targeted document, without modifying the index.

    The outcome is created, updated or unchanged for an upsert, and deleted or not_found for a delete.
    An ID with both actions is deleted; ``has_upsert`` then indicates that a live file would be removed from search.
    """
    scope = Scope.parse(public_id, version)
    staging = read_staging(spark, data_dir)
    index = read_index(spark, data_dir, index_dir)
    changes = build_run_change_set(staging, scope)
    common_columns = [name for name in changes.updates.columns if name in index.columns]
    incoming = F.col("sent")
    stored = F.col("stored")
    n_deletes = F.coalesce("count", F.lit(0))
    outcome = (
        F.when(n_deletes > 0, F.when(stored.isNull(), "not_found").otherwise("deleted"))
        .when(stored.isNull(), "created")
        .when(stored == incoming, "unchanged")
        .otherwise("updated")
    )
    return (
        conform_to_schema(changes.updates, index.schema)
        .select("doc_id", F.struct(*common_columns).alias("sent"))
        .join(changes.deletes.groupBy("doc_id").count(), "doc_id", "full")
        .join(
            index.select("doc_id", F.struct(*common_columns).alias("stored")),
            "doc_id",
            "left",
        )
        .withColumns(
            {
                "outcome": outcome,
                "has_upsert": incoming.isNotNull(),
                "n_deletes": n_deletes,
            }
        )
        .select("doc_id", "outcome", "has_upsert", "n_deletes")
    )


@leaves_no_scratch
def index_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert missing and stale documents and delete orphans so that the index matches a fresh build.

    All fields sourced from staging are compared, arrays element by element; other fields are preserved. Unlike a
    full run, this skips up-to-date documents and also removes files sunset in older releases. The repairs are
    recorded in the ``repaired_documents`` table.
    """
    workspace = Workspace(spark, work_dir)
    index = workspace.working_index(data_dir)
    documents = build_search_documents(build_file_facts(read_staging(spark, data_dir)))
    current = index.read()
    compared_fields = F.struct(
        *(name for name in documents.drop("doc_id").columns if name in current.columns)
    )
    preserved_columns = [
        name for name in current.columns if name not in documents.columns
    ]
    # Include doc_id because Parquet cannot store an empty struct.
    stored_documents = current.select(
        "doc_id",
        compared_fields.alias("stored"),
        F.struct("doc_id", *preserved_columns).alias("kept"),
    )
    expected, stored = F.col("built"), F.col("stored")
    status = (
        F.when(stored.isNull(), "missing")
        .when(expected.isNull(), "orphan")
        .otherwise("stale")
    )
    mismatches = materialize(
        conform_to_schema(documents, current.schema)
        .select("doc_id", compared_fields.alias("built"))
        .join(stored_documents, "doc_id", "full")
        .where(~expected.eqNullSafe(stored))
        .select("doc_id", status.alias("status"), expected, "kept")
    )
    workspace.table("repaired_documents").replace(mismatches.select("doc_id", "status"))
    # Adding the preserved fields completes the documents, so the merge does not need to look them up again.
    preserved_values = (F.col("kept")[name].alias(name) for name in preserved_columns)
    upserts = mismatches.where(expected.isNotNull()).select(
        "doc_id", "built.*", *preserved_values
    )
    index.merge(upserts, deletes=mismatches.where(expected.isNull()))
    return flatten(index.read())


@leaves_no_scratch
def request_replay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update an index restored from a backup with the net effect of replaying all accepted requests in order."""
    index = Workspace(spark, work_dir).working_index(data_dir)
    requests = read_table(spark, data_dir, "index_request")
    index.merge(*compute_net_request_changes(read_staging(spark, data_dir), requests))
    return flatten(index.read())
