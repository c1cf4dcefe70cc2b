"""Tests for search and repository documents, using a catalog small enough to verify by hand."""

import pytest

from shelfwright.plans.exports import repository_export
from shelfwright.plans.indexing import index_build, index_rollback
from shelfwright.schemas import DOCUMENT_SCHEMA
from shelfwright.storage.workspace import Workspace
from tests.support.brute_force import InMemoryIndex
from tests.support.catalogs import (
    make_published_tables,
    make_release_row,
    write_catalog,
)
from tests.support.results import assert_same_rows, rows_by_key
from tests.support.stops import stopping_at

PREFIX = "0" * 36 + "_"

TABLES = {
    "data_file": [
        (1, "plain", PREFIX + "scan.tif", 0, ""),
        (2, "cited", "short", 20, "p"),
        (3, "shared", "oldest, but without participants", 30, "p"),
        (4, "shared", "older", 40, "p"),
        (5, "shared", "newer", 50, "p"),
        (6, None, "no public id", 60, "p"),
        (7, "sunset", "gone", 70, "p"),
        (8, "nameless", None, None, None),
    ],
    "file_participant": [
        (1, 1),
        (2, 1),
        (3, 99),
        (4, 2),
        (5, 2),
        (5, 1),
        (6, 1),
        (6, 2),
        (7, 1),
        (8, 3),
    ],
    "participant": [
        (1, "10-1-a", "Biopsy", "Acute", "40-49", "Female", "Main", "North"),
        (2, "20-2", "Blood", "", None, None, "Main", "South"),
        (3,),
    ],
    "doi_files": [(2, 1), (2, 2), (2, 99), (3, 2), (5, 1)],
    "doi": [(1, "10.1/z"), (2, "10.1/a")],
    "ar_file_info": [
        *(make_release_row(file_id) for file_id in (2, 3, 4, 6)),
        make_release_row(1, "2.0"),
        make_release_row(5, "2.0", kind=2),
        make_release_row(7, sunset="2.0"),
        make_release_row(8, None, kind=2),
    ],
    "metadata_type": [(1, "open", "Scope", "Imaging"), (2, "controlled", "", "Assay")],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("data"), **TABLES)


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("work")))


@pytest.fixture(scope="module")
def search(spark, data_dir, workspace):
    return rows_by_key(index_build(spark, data_dir, workspace.path))


@pytest.fixture(scope="module")
def repository(spark, data_dir, workspace):
    return rows_by_key(
        repository_export(spark, data_dir, work_dir=workspace.path), "file_id"
    )


def test_only_live_public_files_produce_documents(search, repository):
    assert set(search) == set(repository) == {"plain", "cited", "shared", "nameless"}


def test_arrays_preserve_null_positions_and_are_ordered_by_file_then_participant(
    search,
):
    document = search["shared"]
    assert document["cases_samples_participant_id"] == ["20-2", "10-1-a", "20-2"]
    assert document["cases_demographics_sex"] == [None, "Female", None]
    assert document["cases_samples_tissue_type"] == ["", "Acute", ""]


def test_participant_is_repeated_per_doi_link(search):
    assert search["cited"]["cases_samples_participant_id"] == ["10-1-a"] * 3


def test_missing_or_dangling_doi_becomes_null_element(search):
    assert search["plain"]["dois"] == [None]
    assert search["cited"]["dois"] == [None, "10.1/a", "10.1/z"]


def test_file_version_without_flat_rows_is_ignored(search):
    assert search["shared"]["dois"] == [None, "10.1/z"]
    assert (search["shared"]["file_name"], search["shared"]["access"]) == (
        "older",
        "open",
    )


def test_index_is_stored_with_declared_nested_schema(search, workspace):
    assert workspace.index().read().schema == DOCUMENT_SCHEMA


def test_rows_without_public_id_are_counted(search, repository, workspace):
    assert workspace.index().notes["rows_without_public_id"] == 2
    assert workspace.export("repository").current().notes["rows_without_public_id"] == 2


def test_repository_sets_exclude_duplicates_and_blanks(repository):
    document = repository["shared"]
    assert document["redcap_id"] == ["10-1-a", "20-2"]
    assert document["tissue_type"] == ["Acute"]
    assert document["experimental_strategy"] == ["Assay", "Imaging"]
    assert document["workflow_type"] is None


def test_repository_converts_empty_string_to_null_but_preserves_zero_size(
    search, repository
):
    assert (search["plain"]["package_id"], search["plain"]["file_size"]) == ("", 0)
    assert (repository["plain"]["package_id"], repository["plain"]["file_size"]) == (
        None,
        0,
    )


def test_recent_label_depends_only_on_first_row(repository):
    assert repository["plain"]["release_version"] == ["Recently Released"]
    assert repository["shared"]["release_version"] is None


@pytest.mark.parametrize(
    ("file_id", "keys"),
    [
        ("plain", ("101a", "scan.tif", "Scope")),
        ("cited", ("Multiple Participants", None, "Scope")),
        ("nameless", (None, None, "aaaaa")),
    ],
)
def test_sort_keys(repository, file_id, keys):
    document = repository[file_id]
    assert (
        document["participant_id_sort"],
        document["file_name_sort"],
        document["platform_sort"],
    ) == keys


def test_no_file_is_recent_when_latest_release_is_fully_sunset(spark, catalog):
    tables = make_published_tables("a") | {
        "ar_file_info": [make_release_row(1), make_release_row(99, "2.0", sunset="3.0")]
    }
    assert (
        rows_by_key(repository_export(spark, catalog(**tables)), "file_id")["a"][
            "release_version"
        ]
        is None
    )


def test_documents_match_in_memory_reference_regardless_of_partitioning(
    spark, messy, messy_dir, many_partitions
):
    live_rows = [
        row for row in messy["ar_file_info"] if row["release_sunset_version"] is None
    ]
    assert_same_rows(
        index_build(spark, messy_dir),
        InMemoryIndex().run(messy | {"ar_file_info": live_rows}).rows(DOCUMENT_SCHEMA),
    )


def test_interrupted_build_preserves_previous_index(spark, catalog, work_dir):
    index_build(spark, catalog(**make_published_tables("old")), work_dir)
    with stopping_at("file_cases"):
        index_build(spark, catalog(**make_published_tables("new")), work_dir)
    assert set(rows_by_key(Workspace(spark, work_dir).index().read())) == {"old"}


@pytest.mark.parametrize(
    ("version", "ids"), [("1.95", {"cited", "shared", "sunset"}), ("0.5", set())]
)
def test_rollback_restores_documents_as_of_version(spark, data_dir, version, ids):
    assert set(rows_by_key(index_rollback(spark, data_dir, version))) == ids
