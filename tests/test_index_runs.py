"""Tests for jobs that modify a stored index, compared with a reference that applies actions sequentially."""

from decimal import Decimal
from functools import reduce
from pathlib import Path

import pytest

from shelfwright.errors import CatalogError
from shelfwright.operators import joins, scoping
from shelfwright.operators.requests import (
    ALL_FILES_PATH,
    ONE_FILE_PATH,
    ONE_RELEASE_PATH,
)
from shelfwright.plans.exports import change_set_export, dump_release, repository_export
from shelfwright.plans.indexing import (
    BACKFILLED_DOCUMENT_SCHEMA,
    index_build,
    index_rollback,
    index_sync_all,
    index_sync_file,
    index_sync_release,
    release_backfill,
)
from shelfwright.plans.inspection import index_drift
from shelfwright.plans.recovery import index_repair, index_sync_preview, request_replay
from shelfwright.plans.recovery_sql import ORDERED_REQUESTS
from shelfwright.schemas import CASE_LISTS, STAGING_SCHEMAS
from shelfwright.storage.workspace import Workspace
from tests.support.brute_force import InMemoryIndex
from tests.support.catalogs import (
    timestamp_at,
    make_published_tables,
    read_rows,
    make_release_row,
)
from tests.support.messy import VERSIONS
from tests.support.results import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    run_sql,
    sorted_tuples,
)
from tests.support.stops import stopping_at


def make_stored_documents(*doc_ids):
    return [
        {"doc_id": doc_id, "file_name": "old", "curator_note": "by hand"}
        for doc_id in doc_ids
    ]


def test_interrupted_full_sync_leaves_index_unchanged_and_rerun_completes(
    spark, messy, messy_dir, work_dir
):
    with stopping_at("file_cases"):
        index_sync_all(spark, messy_dir, work_dir)
    assert_same_rows(
        Workspace(spark, work_dir).working_index(messy_dir).read(), messy["file_cases"]
    )

    expected = InMemoryIndex(messy["file_cases"]).run(messy).rows()
    assert_same_rows(index_sync_all(spark, messy_dir, work_dir), expected)
    assert_same_rows(index_sync_all(spark, messy_dir, work_dir), expected)
    preview = collect_rows(
        index_sync_preview(spark, messy_dir, index_dir=f"{work_dir}/file_cases")
    )
    assert {row["outcome"] for row in preview} == {"unchanged", "not_found"}


def test_successive_syncs_are_cumulative(spark, messy, messy_dir, work_dir):
    edge_case_ids = ['quote"', "it's", "back\\slash", "", "x' OR '1'='1"]
    expected = InMemoryIndex(messy["file_cases"])
    for public_id in edge_case_ids:
        expected.run(messy, public_id=public_id)
    assert_same_rows(
        index_sync_file(spark, messy_dir, edge_case_ids, work_dir), expected.rows()
    )
    for version in ("1.1", "2.55", "1e30"):
        expected.run(messy, version=Decimal(version))
        assert_same_rows(
            index_sync_release(spark, messy_dir, version, work_dir), expected.rows()
        )


@pytest.mark.parametrize("limit", [0, 1_000])
def test_release_sync_exceeding_key_list_or_broadcast_limit(
    spark, messy, messy_dir, monkeypatch, many_partitions, limit
):
    monkeypatch.setattr(scoping, "MAX_BROADCAST_FILES", limit)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    expected = InMemoryIndex(messy["file_cases"]).run(messy, version=Decimal("3.1"))
    assert_same_rows(index_sync_release(spark, messy_dir, "3.1"), expected.rows())


def test_release_sync_deletes_only_eligible_sunset_files(spark, catalog):
    tables = make_published_tables("rounded", "exact", "shared", "shared", "also live")
    tables["ar_file_info"] = [
        make_release_row(1, sunset="3.0"),
        make_release_row(2, sunset="2.5"),
        make_release_row(3, sunset="3.0"),
        make_release_row(5, sunset="3.0"),
        make_release_row(5, "2.5"),
    ]
    data_dir = catalog(
        **tables,
        file_cases=make_stored_documents("rounded", "exact", "shared", "also live"),
    )
    assert set(rows_by_key(index_sync_release(spark, data_dir, "2.5"))) == {
        "exact",
        "shared",
    }


def test_file_sync_with_empty_id_list_is_noop(spark, catalog):
    result_df = index_sync_file(
        spark,
        catalog(
            **make_published_tables("a", "b"), file_cases=make_stored_documents("a")
        ),
        [],
    )
    assert {
        doc_id: row["file_name"] for doc_id, row in rows_by_key(result_df).items()
    } == {"a": "old"}


def test_sync_uses_existing_index_schema(spark, catalog, work_dir):
    index_build(spark, catalog(**make_published_tables("a")), work_dir)
    documents = rows_by_key(
        index_sync_file(
            spark, catalog(**make_published_tables("a", "b")), "b", work_dir
        )
    )
    assert documents["b"]["file_size"] == 20
    assert "curator_note" not in documents["b"]


def test_dropped_rows_are_counted_even_if_no_documents_remain(spark, catalog, work_dir):
    index_sync_release(
        spark,
        catalog(**make_published_tables(None), file_cases=make_stored_documents("a")),
        "1",
        work_dir,
    )
    assert Workspace(spark, work_dir).index().notes["rows_without_public_id"] == 1


@pytest.mark.parametrize("job", [index_sync_all, index_sync_file])
def test_sync_without_release_versions_fails_before_writing(
    spark, catalog, work_dir, job
):
    data_dir = catalog(
        **make_published_tables("a") | {"ar_file_info": [make_release_row(1, None)]}
    )
    with pytest.raises(CatalogError):
        job(spark, data_dir, work_dir=work_dir)
    assert not Path(work_dir).exists()


@pytest.mark.parametrize(
    "text",
    ["", "v3", "nan", "inf", "3,0", " 3", "3\n", "1_0", "٣", "1e999", "3 or 1=1"],
)
@pytest.mark.parametrize(
    "job",
    [
        index_sync_release,
        index_rollback,
        dump_release,
        change_set_export,
        repository_export,
    ],
)
def test_invalid_version_is_rejected_before_processing(job, text):
    with pytest.raises(ValueError, match="finite number"):
        job(None, "no such folder", version=text)


def test_backfill_resumes_with_unapplied_releases(spark, messy, messy_dir, work_dir):
    index = Workspace(spark, work_dir).index("file_cases_backfill")
    with stopping_at("file_cases_backfill", published=True):
        release_backfill(spark, messy_dir, 3, work_dir)
    assert index.notes["applied_releases"] == ["1.0", "1.1", "2.5"]

    expected = InMemoryIndex()
    for version in VERSIONS:
        expected.run(messy, version=version)
    assert_same_rows(
        release_backfill(spark, messy_dir, 3, work_dir),
        expected.rows(BACKFILLED_DOCUMENT_SCHEMA),
    )
    final_snapshot = index.current()
    assert len(final_snapshot.folders) == 3
    release_backfill(spark, messy_dir, 3, work_dir)
    assert index.current() == final_snapshot


def test_interrupted_backfill_preserves_progress_with_default_step_size(
    spark, catalog, work_dir
):
    versions = [f"{major}.0" for major in range(1, 7)]
    release_rows = [
        make_release_row(file_id, version)
        for file_id, version in enumerate(versions, 1)
    ]
    data_dir = catalog(
        **make_published_tables(*versions) | {"ar_file_info": release_rows}
    )
    index = Workspace(spark, work_dir).index("file_cases_backfill")
    with stopping_at("file_cases_backfill", published=True):
        release_backfill(spark, data_dir, work_dir=work_dir)
    assert index.notes["applied_releases"] == versions[:4]

    assert (
        sorted(rows_by_key(release_backfill(spark, data_dir, work_dir=work_dir)))
        == versions
    )
    rerun_output_dir = list(index.current().folders.values())[-1]
    assert sorted(rows_by_key(spark.read.parquet(rerun_output_dir))) == versions[4:]


def test_backfill_step_keeps_latest_release_with_flat_rows(
    spark, catalog, work_dir, many_partitions
):
    tables = make_published_tables(
        "a", "shared", "shared", "shared", "back", "gone", None
    )
    tables["file_participant"] = [(file_id, 1) for file_id in (1, 2, 3, 5, 6, 7, None)]
    tables["ar_file_info"] = [
        *(
            make_release_row(1),
            make_release_row(1),
            make_release_row(1, "2.0", kind=99),
            make_release_row(1, None),
            make_release_row(1, "4.0"),
        ),
        *(make_release_row(2), make_release_row(3, "2.0"), make_release_row(4, "3.0")),
        *(
            make_release_row(5, sunset="2.0"),
            make_release_row(5, "3.0"),
            make_release_row(6, sunset="2.0"),
            make_release_row(6, "2.0"),
        ),
        *(make_release_row(7), make_release_row(None)),
    ]
    data_dir = catalog(**tables)
    with stopping_at("file_cases_backfill", published=True):
        release_backfill(spark, data_dir, 3, work_dir)
    index = Workspace(spark, work_dir).index("file_cases_backfill")

    def get_releases_and_case_counts():
        df = index.read().selectExpr(
            "doc_id",
            "string(written_by) AS writer",
            "size(cases.tissue_source) AS slots",
        )
        return sorted_tuples(df, *df.columns)

    assert get_releases_and_case_counts() == [
        ("a", "1.0", 2),
        ("back", "3.0", 1),
        ("shared", "2.0", 1),
    ]
    release_backfill(spark, data_dir, 3, work_dir)
    assert get_releases_and_case_counts() == [
        ("a", "4.0", 1),
        ("back", "3.0", 1),
        ("shared", "2.0", 1),
    ]


def test_sync_preview_without_release_versions_fails(spark, catalog):
    with pytest.raises(CatalogError):
        index_sync_preview(
            spark,
            catalog(
                **make_published_tables("a")
                | {"ar_file_info": [make_release_row(1, None)]}
            ),
        )


def test_repair_restores_every_field_and_preserves_manually_added_fields(
    spark, catalog, work_dir
):
    field_paths = ["file_id", "access", "dois", *CASE_LISTS]
    tables = make_published_tables(*field_paths, "sound", "missing")
    staging_dir = catalog(**tables)
    expected = InMemoryIndex().run(
        {name: read_rows(staging_dir, name) for name in STAGING_SCHEMAS}
    )
    for doc_id in (*field_paths, "sound"):
        size = str(expected.documents[doc_id]["file_size"])
        expected.update(
            doc_id, {"file_size": size, "doi": "old", "curator_note": "by hand"}
        )
    corrupted = InMemoryIndex(
        [
            document | {"doc_id": doc_id}
            for doc_id, document in expected.documents.items()
        ]
    )
    corrupted.delete("missing")
    for path in field_paths:
        bad_value = "wrong" if path in ("file_id", "access") else ["wrong"]
        corrupted.update(
            path,
            reduce(
                lambda value, name: {name: value}, reversed(path.split(".")), bad_value
            ),
        )
    data_dir = catalog(
        **tables, file_cases=[*corrupted.documents.values(), ("orphan",)]
    )

    repaired_table = Workspace(spark, work_dir).table("repaired_documents")
    for expected_repairs in (
        [
            *((path, "stale") for path in field_paths),
            ("missing", "missing"),
            ("orphan", "orphan"),
        ],
        [],
    ):
        assert_same_rows(index_repair(spark, data_dir, work_dir), expected.rows())
        assert sorted_tuples(repaired_table.read(), "doc_id", "status") == sorted(
            expected_repairs, key=repr
        )


def test_repaired_sample_index_matches_fresh_build(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    built_df = index_build(spark, data_dir)
    expected_df = built_df.withColumn("file_size", built_df["file_size"].cast("string"))
    assert_same_rows(
        index_repair(spark, data_dir).select(*built_df.columns), expected_df
    )


def test_repair_leaves_no_drift(spark, messy_dir, work_dir):
    index_repair(spark, messy_dir, work_dir)
    assert {
        row["status"]
        for row in collect_rows(index_drift(spark, messy_dir, f"{work_dir}/file_cases"))
    } == {"same"}


@pytest.mark.parametrize(
    "full_runs",
    [[], [(500, timestamp_at(25), "PUT", ALL_FILES_PATH)]],
    ids=["no full run", "one"],
)
def test_request_replay_matches_sequential_execution(spark, messy, catalog, full_runs):
    requests = [
        row for row in messy["index_request"] if row["url_path"] != ALL_FILES_PATH
    ]
    data_dir = catalog(**messy | {"index_request": requests + full_runs})
    expected = InMemoryIndex(messy["file_cases"])
    for request in run_sql(data_dir, ORDERED_REQUESTS):
        if request["route"] == "release":
            expected.run(messy, version=Decimal(request["argument"]))
        else:
            expected.run(messy, public_id=request["argument"])
    assert_same_rows(request_replay(spark, data_dir), expected.rows())


def test_deleted_and_recreated_document_loses_curator_note(spark, catalog):
    tables = make_published_tables("a") | {
        "ar_file_info": [make_release_row(1, sunset="3.0"), make_release_row(1, "5.0")]
    }
    requests = [
        (1, timestamp_at(0), "PUT", ONE_RELEASE_PATH + "3"),
        (2, timestamp_at(1), "PUT", ONE_FILE_PATH + "a"),
    ]
    document = rows_by_key(
        request_replay(
            spark,
            catalog(
                **tables, file_cases=make_stored_documents("a"), index_request=requests
            ),
        )
    )["a"]
    assert (document["file_name"], document["curator_note"]) == ("name-1", None)
