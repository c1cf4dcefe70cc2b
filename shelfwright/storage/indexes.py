"""Look up a workspace's indexes by name. Names are arbitrary strings, never interpreted as patterns or paths."""

import hashlib
import re

from pyspark.sql.types import StructType

from shelfwright.schemas import INDEX_NAME
from shelfwright.storage.files import SharedPath
from shelfwright.storage.table import StoredTable
from shelfwright.storage.workspace import Workspace

# The main index and its copies are stored under their unhashed names, where the other jobs write them.
_INDEX_NAME_PATTERN = re.compile(rf"{INDEX_NAME}[a-z0-9_.]{{0,100}}")
_OTHER_INDEXES_FOLDER = "indexes"


def get_index(workspace: Workspace, name: str) -> StoredTable:
    """Return the index with this exact name. It may not exist yet."""
    if _INDEX_NAME_PATTERN.fullmatch(name):
        return workspace.index(name)
    return workspace.within(_OTHER_INDEXES_FOLDER).index(
        hashlib.sha256(name.encode()).hexdigest()
    )


def create_index(workspace: Workspace, name: str, mapping: StructType) -> StoredTable:
    """Return the named index, creating an empty one if it does not exist."""
    return get_index(workspace, name).create(mapping, index_name=name)


def list_index_names(workspace: Workspace) -> list[str]:
    """Return the sorted names of all existing indexes."""
    spark = workspace.spark
    other_indexes = workspace.within(_OTHER_INDEXES_FOLDER)
    unhashed_names = filter(
        _INDEX_NAME_PATTERN.fullmatch, SharedPath(spark, workspace.path).names()
    )
    names = [name for name in unhashed_names if workspace.table(name).key == ["doc_id"]]
    names += [
        other_indexes.table(folder).notes.get("index_name")
        for folder in SharedPath(spark, other_indexes.path).names()
    ]
    return sorted(name for name in names if name is not None)
