"""Publish output atomically: write new data folders first, then commit a small manifest that references them.

    PATH/data/<unique name>/     immutable data written by Spark
    PATH/versions/<number>.json  manifest listing each version's folders; the highest number is current

An interrupted job leaves the current version unchanged. Earlier versions stay readable and are never
deleted here: ``unused_folders`` lists what a retention policy may delete.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from shelfwright.errors import ConcurrentWriteError
from shelfwright.storage.files import SharedPath, unique_folder

CONTENT = "content"


@dataclass(frozen=True)
class Version:
    """Named data folders and their metadata (``notes``). Version 0 means nothing has been published yet."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass
class Draft:
    """An uncommitted version. It consists of ``folder`` unless the writer sets different ``parts``."""

    folder: str
    replaces: Version
    parts: dict[str, str]
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A folder whose content is replaced atomically. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = SharedPath(spark, f"{self.path}/versions")

    def current(self) -> Version:
        """Return the latest published version."""
        name = self._log.last_name("*.json")
        return self.version(int(name.removesuffix(".json"))) if name else Version()

    def is_published(self) -> bool:
        """Return whether a current version exists and has not been dropped."""
        current = self.current()
        return bool(current.folders or current.notes)

    def content(self) -> str:
        """Return the current version's data folder, for single-folder output."""
        folders = self.current().folders
        if CONTENT not in folders:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        return folders[CONTENT]

    def version(self, number: int) -> Version:
        """Load a published version by number."""
        manifest = json.loads(self._entry(number).read_text())
        folders = {
            name: self._absolute(folder) for name, folder in manifest["folders"].items()
        }
        return Version(number, folders, manifest["notes"])

    def new_folder(self) -> str:
        """Return a new path to write to. It is not visible to readers until it is published."""
        return unique_folder(f"{self.path}/data", "write")

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Yield a draft to write to, and publish it if the block exits without an exception."""
        folder = self.new_folder()
        draft = Draft(folder, self.current(), {CONTENT: folder})
        yield draft
        self.publish(draft.replaces, draft.parts, **draft.notes)

    def publish(
        self, parent_version: Version, folders: dict[str, str], **notes: Any
    ) -> None:
        """Commit the folders as the version after ``parent_version``. Fails if another job committed first."""
        manifest = {
            "folders": {name: self._relative(path) for name, path in folders.items()},
            "notes": notes,
        }
        temp_file = self._log / f"{uuid4().hex}.draft"
        temp_file.write_text(json.dumps(manifest, indent=1))
        try:
            temp_file.move_to(self._entry(parent_version.number + 1))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed while this job was writing to it"
            ) from error

    def unused_folders(self) -> list[str]:
        """List data folders that the current version does not reference: earlier versions and uncommitted writes."""
        referenced = [f"{folder}/" for folder in self.current().folders.values()]
        data_root = SharedPath(self.spark, f"{self.path}/data")
        all_folders = [f"{data_root}/{name}" for name in data_root.names()]
        return [
            folder
            for folder in all_folders
            if not any(ref.startswith(f"{folder}/") for ref in referenced)
        ]

    def _entry(self, number: int) -> SharedPath:
        return self._log / f"{number:012d}.json"

    def _relative(self, folder: str) -> str:
        """Make paths under the root relative to it, so that the root folder can be relocated."""
        return (
            "@" + folder.removeprefix(self.path)
            if folder.startswith(f"{self.path}/")
            else folder
        )

    def _absolute(self, folder: str) -> str:
        return self.path + folder[1:] if folder.startswith("@/") else folder
