"""Tests for backing up, restoring and dropping indexes."""

import json
from pathlib import Path

import pytest

from shelfwright.errors import VerificationError
from shelfwright.plans import lifecycle, logs, maintenance
from shelfwright.schemas import STORED_DOCUMENT_SCHEMA
from shelfwright.storage.indexes import create_index, list_index_names, get_index
from shelfwright.storage.workspace import Workspace
from tests.support.catalogs import timestamp_at
from tests.support.results import assert_same_rows, collect_rows, sorted_tuples
from tests.support.stops import stopping_at

LISTING_COLUMNS = ("index_name", "status", "n_before", "n_after")


def make_bulk_log(*actions):
    """Build bulk log rows from (index, doc_id, fields) tuples. Pass None as the fields to delete the document."""
    entries = []
    for index, doc_id, fields in actions:
        target = {"_index": index, "_id": doc_id}
        entries += (
            [{"delete": target}]
            if fields is None
            else [{"update": target}, {"doc": fields}]
        )
    return [
        (1, line_no, timestamp_at(0), json.dumps(entry))
        for line_no, entry in enumerate(entries)
    ]


def test_drop_removes_only_the_named_index(spark, catalog, work_dir):
    log = make_bulk_log(
        ("file_cases", "b", {}),
        ("file_*", "a", {}),
        ("../file_cases", "a", {}),
        ("../file_cases", "a", None),
        ("only deleted from", "a", None),
    )
    logs.bulk_log_apply_all(
        spark, catalog(file_cases=[("a",)], bulk_line=log), work_dir
    )
    retained_indexes = [("../file_cases", "kept", 0, 0), ("file_cases", "kept", 2, 2)]
    for outcome in (("dropped", 1, None), ("not_found", None, None)):
        listing_df = lifecycle.index_drop(spark, work_dir, "file_*")
        assert sorted_tuples(listing_df, *LISTING_COLUMNS) == sorted(
            [*retained_indexes, ("file_*", *outcome)], key=repr
        )

    workspace = Workspace(spark, work_dir)
    with pytest.raises(FileNotFoundError):
        get_index(workspace, "file_*").read()
    assert create_index(workspace, "file_*", STORED_DOCUMENT_SCHEMA).read().count() == 0
    assert list_index_names(workspace) == ["../file_cases", "file_*", "file_cases"]


def test_restore_reverts_all_writes_after_interruption(spark, catalog, work_dir):
    stored_docs = [
        {"doc_id": "deleted", "curator_note": "by hand"},
        {"doc_id": "changed", "dois": []},
        {"doc_id": "rewritten", "access": "", "cases": {}},
    ]
    writes = {
        "deleted": None,
        "changed": {"dois": None},
        "rewritten": {"cases": None},
        "created": {"access": "open"},
    }
    data_dir = catalog(
        file_cases=stored_docs,
        bulk_line=make_bulk_log(*(("file_cases", *write) for write in writes.items())),
    )
    original_rows = collect_rows(
        Workspace(spark, work_dir).working_index(data_dir).read()
    )
    lifecycle.index_backup(spark, data_dir, work_dir=work_dir)
    logs.bulk_log_apply(spark, data_dir, work_dir)
    with stopping_at("file_cases"):
        lifecycle.index_restore(spark, work_dir)

    assert sorted_tuples(
        lifecycle.index_restore(spark, work_dir),
        "doc_id",
        "effect",
        "access",
        "curator_note",
    ) == [
        ("changed", "reverted", None, None),
        ("created", "removed", None, None),
        ("deleted", "recovered", None, "by hand"),
        ("rewritten", "same", "", None),
    ]
    assert set(sorted_tuples(lifecycle.index_restore(spark, work_dir), "effect")) == {
        ("same",)
    }
    lifecycle.index_drop(spark, work_dir, "file_cases")
    assert set(sorted_tuples(lifecycle.index_restore(spark, work_dir), "effect")) == {
        ("recovered",)
    }
    for name in ("file_cases", "file_cases_backup"):
        assert_same_rows(Workspace(spark, work_dir).index(name).read(), original_rows)


def test_migration_backup_restores_previous_mapping(spark, catalog, work_dir):
    maintenance.index_retype_file_size(
        spark, catalog(file_cases=[{"doc_id": "a", "file_size": "n/a"}]), work_dir
    )
    assert sorted_tuples(
        lifecycle.index_restore(spark, work_dir), "effect", "file_size"
    ) == [("reverted", "n/a")]


def test_restore_rejects_missing_or_incomplete_backup(spark, catalog, work_dir):
    with pytest.raises(VerificationError, match="no finished backup"):
        lifecycle.index_restore(spark, work_dir)
    lifecycle.index_backup(spark, catalog(file_cases=[("a",)]), work_dir=work_dir)
    next(Path(work_dir).rglob("part-*.parquet")).unlink()
    with pytest.raises(VerificationError, match="0 of its 1"):
        lifecycle.index_restore(spark, work_dir)
    assert not Workspace(spark, work_dir).index().exists()
