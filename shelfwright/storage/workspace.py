"""The working directory where jobs store their tables and exports."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.schemas import INDEX_NAME
from shelfwright.sources.tables import read_table, table_path
from shelfwright.storage.files import unique_folder
from shelfwright.storage.scratch import shared_folder
from shelfwright.storage.table import StoredTable
from shelfwright.storage.versions import VersionedFolder


class Workspace:
    """A working directory. Jobs that share a ``work_dir`` can use each other's output and resume on rerun.

    Defaults to a new folder under the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        self.spark = spark
        self.path = (
            work_dir.rstrip("/")
            if work_dir
            else unique_folder(shared_folder(spark), "run")
        )

    def within(self, name: str) -> "Workspace":
        """Return a separate workspace nested under this one."""
        return Workspace(self.spark, f"{self.path}/{name}")

    def table(self, name: str, *key: str) -> StoredTable:
        """Return the named stored table. It may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", key)

    def index(self, name: str = INDEX_NAME) -> StoredTable:
        """Return a stored table of documents, keyed by ``doc_id``."""
        return self.table(name, "doc_id")

    def quarantine(self, source: str, *key: str) -> StoredTable:
        """Return the quarantine table for rows rejected from a source table."""
        return self.table(f"quarantine/{source}", *key)

    def export(self, name: str) -> VersionedFolder:
        """Return a versioned folder for files read by external consumers."""
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def working_index(self, data_dir: str) -> StoredTable:
        """Return this workspace's index, initialized with the rows and schema of the data folder's index."""
        return self._working_copy(data_dir, INDEX_NAME, "doc_id")

    def working_participants(self, data_dir: str) -> StoredTable:
        """Return this workspace's participant table, initialized as a copy of the one in the data folder."""
        return self._working_copy(data_dir, "participant", "participant_id")

    def _working_copy(self, data_dir: str, name: str, key: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/{name}", [key], copy_of=table_path(data_dir, name)
        )


def read_index(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Read the index for reporting, from the stored table at ``index_dir`` if given, else from the data folder."""
    return (
        StoredTable(spark, index_dir).read()
        if index_dir
        else read_table(spark, data_dir, INDEX_NAME)
    )
