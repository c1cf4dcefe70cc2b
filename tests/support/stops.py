"""Fault injection helpers that simulate a process crash at a chosen step of a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shelfwright.storage.versions import VersionedFolder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(table_name, published=False):
    """Inject and expect a crash just before data is first published to the table, or just after if ``published``."""
    original_publish = VersionedFolder.publish

    def publish_or_crash(folder, after, folders, **metadata):
        should_crash = (
            folder.path.endswith(f"/{table_name}") and folders != after.folders
        )
        if published or not should_crash:
            original_publish(folder, after, folders, **metadata)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with patch.object(VersionedFolder, "publish", publish_or_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
