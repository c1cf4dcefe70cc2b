"""Jobs that back up, restore and drop the indexes in a workspace."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.errors import VerificationError
from shelfwright.functions.nested import flatten
from shelfwright.functions.values import create_literal_df
from shelfwright.schemas import ID, INDEX_NAME, TEXT, struct
from shelfwright.storage.indexes import list_index_names, get_index
from shelfwright.storage.table import StoredTable
from shelfwright.storage.workspace import Workspace

BACKUP_NAME = f"{INDEX_NAME}_backup"


def index_backup(
    spark: SparkSession,
    data_dir: str,
    backup_name: str = BACKUP_NAME,
    work_dir: str | None = None,
) -> DataFrame:
    """Back up the index and its mapping to separate files, unaffected by later index writes or drops."""
    workspace = Workspace(spark, work_dir)
    backup = get_index(workspace, backup_name)
    write_backup(
        workspace.working_index(data_dir).read(), backup, index_name=backup_name
    )
    return flatten(backup.read())


def index_restore(
    spark: SparkSession,
    work_dir: str,
    backup_name: str = BACKUP_NAME,
    index_name: str = INDEX_NAME,
) -> DataFrame:
    """Restore an index from a backup, creating it if missing, and report the effect on each document.

    The ``effect`` is recovered if only the backup has the document, removed if only the index has it, reverted if a
    field differs, and otherwise same. The other columns are the restored fields. An incomplete backup is rejected.
    """
    workspace = Workspace(spark, work_dir)
    backup = get_index(workspace, backup_name)
    index = get_index(workspace, index_name)
    backup_df = _read_verified_backup(backup)
    current_df = index.read() if index.exists() else backup_df.limit(0)
    effects = workspace.table("restored_documents")
    effects.replace(_classify_restore_effects(flatten(backup_df), flatten(current_df)))
    index.replace(backup_df, index_name=index_name)
    return effects.read().join(flatten(index.read()), "doc_id", "left")


def index_drop(spark: SparkSession, work_dir: str, index_name: str) -> DataFrame:
    """Drop an index by exact name, and list all indexes with their document counts before and after.

    The ``status`` is dropped, kept or, for an unknown name, not_found. A count is null if the index does not exist.
    """
    workspace = Workspace(spark, work_dir)
    counts_before = _document_counts(workspace)
    if index_name in counts_before:
        get_index(workspace, index_name).drop()
    counts_after = _document_counts(workspace)
    rows = [
        {
            "index_name": name,
            "status": (
                "kept"
                if name in counts_after
                else "dropped" if name in counts_before else "not_found"
            ),
            "n_before": counts_before.get(name),
            "n_after": counts_after.get(name),
        }
        for name in sorted({*counts_before, index_name})
    ]
    return create_literal_df(
        spark, rows, struct(index_name=TEXT, status=TEXT, n_before=ID, n_after=ID)
    )


def write_backup(documents: DataFrame, backup: StoredTable, **notes: str) -> None:
    """Write the documents and record their count, so a restore can verify that the backup is complete."""
    backup.replace(documents, n_backed_up=documents.count(), **notes)


def _read_verified_backup(backup: StoredTable) -> DataFrame:
    expected_count = backup.notes.get("n_backed_up")
    if expected_count is None:
        raise VerificationError(f"there is no finished backup at {backup.path}")
    backup_df = backup.read()
    if (actual_count := backup_df.count()) != expected_count:
        raise VerificationError(
            f"the backup at {backup.path} holds {actual_count} of its {expected_count} documents"
        )
    return backup_df


def _classify_restore_effects(backup_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Diff the backup against the index. A missing or retyped field matches only if null wherever it exists."""
    backup_doc = F.col("was")
    current_doc = F.col("now")
    backup_types = dict(backup_df.dtypes)
    current_types = dict(current_df.dtypes)
    common_fields = [
        name for name in backup_types if backup_types[name] == current_types.get(name)
    ]
    match_conditions = [
        *(backup_doc[name].eqNullSafe(current_doc[name]) for name in common_fields),
        *(
            backup_doc[name].isNull()
            for name in backup_types
            if name not in common_fields
        ),
        *(
            current_doc[name].isNull()
            for name in current_types
            if name not in common_fields
        ),
    ]
    effect = (
        F.when(current_doc.isNull(), "recovered")
        .when(backup_doc.isNull(), "removed")
        .when(reduce(lambda acc, condition: acc & condition, match_conditions), "same")
        .otherwise("reverted")
    )
    return (
        backup_df.select("doc_id", F.struct("*").alias("was"))
        .join(current_df.select("doc_id", F.struct("*").alias("now")), "doc_id", "full")
        .select("doc_id", effect.alias("effect"))
    )


def _document_counts(workspace: Workspace) -> dict[str, int]:
    return {
        name: get_index(workspace, name).read().count()
        for name in list_index_names(workspace)
    }
