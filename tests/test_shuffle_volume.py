"""Tests that jobs limit full-document shuffles and that the shuffle optimizations preserve results."""

import json
import random

import pytest

from shelfwright.operators import scoping, screening
from shelfwright.operators.flat import build_file_facts
from shelfwright.operators.requests import ALL_FILES_PATH, ONE_RELEASE_PATH
from shelfwright.plans import exports, exports_sql, indexing, recovery
from shelfwright.sources.staging import read_staging
from shelfwright.storage import table as table_module
from shelfwright.storage.workspace import Workspace
from shelfwright.streaming.documents import (
    stream_participant_reindex,
    stream_release_documents,
)
from tests.support.brute_force import InMemoryIndex
from tests.support.catalogs import timestamp_at, make_published_tables, make_release_row
from tests.support.results import assert_same_rows, collect_rows, run_sql, sorted_tuples

N_FILES, TEXT_LENGTH = 400, 10_000
DOC_IDS = [f"id-{number}" for number in range(N_FILES)]


def make_incompressible_text(seed):
    """Return synthetic text of random hex digits that resists compression and dominates the row size."""
    return random.Random(seed).randbytes(TEXT_LENGTH // 2).hex()


def make_tables_with_long_file_names():
    return make_published_tables(*DOC_IDS) | {
        "data_file": [
            (n, doc_id, make_incompressible_text(doc_id))
            for n, doc_id in enumerate(DOC_IDS, 1)
        ]
    }


@pytest.fixture
def as_if_large(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(table_module, "MAX_UNSCREENED_BYTES", 0)


@pytest.fixture
def times_shuffled(spark, tmp_path_factory, as_if_large):
    """Provide a function that returns a job's rows and its ratio of shuffle write bytes to N_FILES * TEXT_LENGTH."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def measure_shuffle(job):
        log_dir = tmp_path_factory.mktemp("events")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            rows = collect_rows(job())
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        shuffle_bytes = sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        )
        return rows, shuffle_bytes / (N_FILES * TEXT_LENGTH)

    return measure_shuffle


def export_and_apply_change_set(spark, data_dir, work_dir):
    exports.change_set_export(spark, data_dir, work_dir=work_dir)
    return indexing.change_set_apply(
        spark, data_dir, Workspace(spark, work_dir).export("change_set").content()
    )


@pytest.mark.parametrize("words", [1, 8, 2**20])
def test_bloom_anti_join_is_exact_for_any_filter_size(spark, monkeypatch, words):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    df = spark.range(1_000).selectExpr("nullif(id % 700, 0) AS key", "id AS value")
    keys_df = spark.range(400).selectExpr("nullif(id % 300 * 3, 0) AS key")
    assert_same_rows(
        screening.bloom_anti_join(df, keys_df, ["key"]),
        df.join(keys_df, "key", "left_anti"),
    )


def test_export_and_apply_shuffle_files_once(spark, catalog, work_dir, times_shuffled):
    stored_docs = [
        {"doc_id": doc_id, "file_name": make_incompressible_text(doc_id)[::-1]}
        for doc_id in DOC_IDS
    ]
    stored_docs[0]["curator_note"] = "by hand"
    data_dir = catalog(**make_tables_with_long_file_names(), file_cases=stored_docs)
    rows, shuffle_ratio = times_shuffled(
        lambda: export_and_apply_change_set(spark, data_dir, work_dir)
    )
    expected = [
        {"curator_note": None}
        | row
        | {"file_name": make_incompressible_text(row["doc_id"])}
        for row in stored_docs
    ]
    assert sorted_tuples(rows, *expected[0]) == sorted_tuples(expected, *expected[0])
    assert 0 < shuffle_ratio < 1.5


def test_bloom_filtered_merge_matches_in_memory_index(
    spark, messy, messy_dir, work_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(screening, "FILTER_WORDS", 2)
    assert_same_rows(
        export_and_apply_change_set(spark, messy_dir, work_dir),
        InMemoryIndex(messy["file_cases"]).run(messy).rows(),
    )


def test_correcting_all_documents_does_not_shuffle_them(spark, catalog, times_shuffled):
    data_dir = catalog(
        **make_tables_with_long_file_names(),
        participant_change=[(1, 1, timestamp_at(0), False, b"10-2")],
    )
    rows, shuffle_ratio = times_shuffled(
        lambda: stream_participant_reindex(spark, data_dir)
    )
    assert [row["cases_samples_participant_id"] for row in rows] == [["10-2"]] * N_FILES
    # File rows are shuffled once for the initial build and once for the rebuild.
    assert 0 < shuffle_ratio < 2.5


@pytest.mark.parametrize("per_release", [False, True])
def test_file_facts_match_with_and_without_stored_links(
    spark, messy_dir, many_partitions, per_release
):
    staging = read_staging(spark, messy_dir)
    assert_same_rows(
        build_file_facts(staging, per_release, store_links=False),
        build_file_facts(staging, per_release),
    )


def test_release_stream_shuffles_files_once(spark, catalog, times_shuffled):
    data_dir = catalog(**make_tables_with_long_file_names())
    rows, shuffle_ratio = times_shuffled(
        lambda: stream_release_documents(spark, data_dir)
    )
    assert {row["file_id"]: row["file_name"] for row in rows} == {
        doc_id: make_incompressible_text(doc_id) for doc_id in DOC_IDS
    }
    assert 0 < shuffle_ratio < 1.5


def test_release_documents_are_exact_with_saturated_bloom_filter(
    spark, messy_dir, many_partitions, monkeypatch
):
    monkeypatch.setattr(screening, "FILTER_WORDS", 1)
    assert_same_rows(
        stream_release_documents(spark, messy_dir),
        run_sql(messy_dir, exports_sql.EXPORTED_DOCUMENTS),
    )


def test_backfill_step_shuffles_only_its_own_files(
    spark, catalog, times_shuffled, monkeypatch
):
    monkeypatch.setattr(scoping, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(scoping, "MAX_BROADCAST_FILES", 0)
    versions = {doc_id: f"{n % 2 + 1}.0" for n, doc_id in enumerate(DOC_IDS)}
    releases = [
        make_release_row(n, version) for n, version in enumerate(versions.values(), 1)
    ]
    data_dir = catalog(
        **make_tables_with_long_file_names() | {"ar_file_info": releases}
    )
    rows, shuffle_ratio = times_shuffled(
        lambda: indexing.release_backfill(spark, data_dir, releases_per_step=1)
    )
    assert sorted((row["doc_id"], str(row["written_by"])) for row in rows) == sorted(
        versions.items()
    )
    assert 0 < shuffle_ratio < 2.5


def test_replay_shuffles_only_documents_written_by_multiple_runs(
    spark, catalog, times_shuffled
):
    tables = make_tables_with_long_file_names()
    tables["ar_file_info"].append(make_release_row(1, "2.0"))
    requests = [
        (1, timestamp_at(0), "PUT", ALL_FILES_PATH),
        (2, timestamp_at(1), "PUT", ONE_RELEASE_PATH + "2"),
    ]
    stored_docs = [
        {"doc_id": doc_id, "file_name": make_incompressible_text(doc_id)[::-1]}
        for doc_id in DOC_IDS
    ]
    data_dir = catalog(**tables, file_cases=stored_docs, index_request=requests)
    rows, shuffle_ratio = times_shuffled(
        lambda: recovery.request_replay(spark, data_dir)
    )
    assert [row["cases_samples_participant_id"] for row in rows] == [["10-1"]] * N_FILES
    assert all(
        row["file_name"] == make_incompressible_text(row["doc_id"]) for row in rows
    )
    assert 0 < shuffle_ratio < 1.5


def test_repair_shuffles_stored_documents_only_for_comparison(
    spark, catalog, times_shuffled
):
    stored_docs = [
        {"doc_id": doc_id, "curator_note": make_incompressible_text(doc_id)}
        for doc_id in DOC_IDS
    ]
    data_dir = catalog(**make_published_tables(*DOC_IDS), file_cases=stored_docs)
    rows, shuffle_ratio = times_shuffled(lambda: recovery.index_repair(spark, data_dir))
    assert sorted_tuples(rows, *stored_docs[0]) == sorted_tuples(
        stored_docs, *stored_docs[0]
    )
    assert {row["access"] for row in rows} == {"open"}
    assert 0 < shuffle_ratio < 1.5


def test_repair_succeeds_with_no_fields_to_preserve(spark, catalog, work_dir):
    indexing.index_build(spark, catalog(**make_published_tables("a")), work_dir)
    assert sorted_tuples(
        recovery.index_repair(spark, catalog(**make_published_tables("b")), work_dir),
        "doc_id",
    ) == [("b",)]
