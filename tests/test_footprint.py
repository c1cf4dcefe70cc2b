"""Tests for job scan volume and scratch data cleanup."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfwright.operators.scoping import Scope
from shelfwright.plans import exports, facets, indexing, inspection, logs, recovery
from shelfwright.sources.staging import read_staging
from shelfwright.storage.scratch import scratch_scope
from shelfwright.storage.workspace import Workspace
from shelfwright.streaming.documents import stream_participant_reindex
from tests.support.catalogs import timestamp_at, make_published_tables, make_release_row
from tests.support.results import collect_rows


@pytest.fixture
def records_read(spark, tmp_path_factory):
    """Return a function that counts an action's input records, using an event log enabled only while it runs."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def count_input_records(action):
        log_dir = tmp_path_factory.mktemp("events")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            action()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)

    return count_input_records


def test_single_file_sync_scan_volume_stays_bounded_with_10x_data(
    spark, catalog, tmp_path, settings, records_read
):
    settings({"parquet.page.row.count.limit": "100"})

    def measure_scan_volume(n_files):
        tables = make_published_tables(
            "id-0", *(f"id-{i:06d}" for i in range(n_files - 2)), "id-0"
        )
        tables["ar_file_info"][0] = make_release_row(1, sunset="1.0")
        data_dir = catalog(**tables)
        for path in Path(data_dir).rglob("part-*"):
            pq.write_table(pq.read_table(path), path, row_group_size=100)
        staging = read_staging(spark, data_dir)
        index = Workspace(spark, str(tmp_path / str(n_files))).index()
        indexing.build_index(staging, index)
        sync_reads = records_read(
            lambda: indexing.sync_index(staging, index, Scope.parse("id-0"))
        )
        return sync_reads + records_read(
            lambda: collect_rows(
                index.read(matching=spark.sql("SELECT 'id-0' AS doc_id"))
            )
        )

    small_catalog_reads = measure_scan_volume(2_000)
    large_catalog_reads = measure_scan_volume(20_000)
    assert 0 < large_catalog_reads < 1.5 * small_catalog_reads < 3_000


@pytest.mark.parametrize(
    "job", [indexing.index_build, facets.facet_counts, inspection.index_drift]
)
def test_participant_links_are_scanned_once(spark, catalog, records_read, job):
    dangling_links = [(1, 2 * i) for i in range(10_000)]
    data_dir = catalog(
        **make_published_tables("a") | {"file_participant": [(1, 1), *dangling_links]}
    )
    assert 10_000 < records_read(lambda: collect_rows(job(spark, data_dir))) < 11_000


def test_multi_step_backfill_scans_staging_once(spark, catalog, records_read):
    versions = ["1.0", "2.0", "3.0"]
    dangling_links = [(1, 2 * i) for i in range(10_000)]
    tables = {
        "file_participant": [(1, 1), *dangling_links],
        "ar_file_info": [make_release_row(1, version) for version in versions],
    }
    data_dir = catalog(**make_published_tables("a") | tables)
    assert (
        10_000
        < records_read(
            lambda: collect_rows(indexing.release_backfill(spark, data_dir, 1))
        )
        < 11_000
    )


def test_streaming_reindex_scans_participant_links_once_per_build(
    spark, catalog, records_read
):
    tables = {
        "file_participant": [(1, 1)] * 10_000,
        "participant_change": [(1, 1, timestamp_at(0), False, b"10-2")],
    }
    data_dir = catalog(**make_published_tables("a") | tables)
    # Three scans: the initial build, the lookup of affected files and the rebuild.
    assert (
        30_000
        < records_read(
            lambda: collect_rows(stream_participant_reindex(spark, data_dir))
        )
        < 31_000
    )


def list_scratch_files(spark):
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()
    )


@pytest.mark.parametrize(
    "job",
    [
        indexing.index_sync_release,
        recovery.index_repair,
        logs.bulk_log_apply,
        exports.repository_array_export,
    ],
)
def test_job_cleans_up_scratch_data_after_publishing(spark, catalog, work_dir, job):
    files_before = list_scratch_files(spark)
    result_df = job(
        spark,
        catalog(**make_published_tables("a"), file_cases=[("a",)]),
        work_dir=work_dir,
    )
    assert list_scratch_files(spark) <= files_before
    assert len(collect_rows(result_df)) == 1


def test_scratch_scope_removes_dump_checkpoint(spark, catalog, work_dir):
    files_before = list_scratch_files(spark)
    with scratch_scope():
        assert (
            len(
                collect_rows(
                    exports.dump_all(
                        spark, catalog(**make_published_tables("a")), work_dir
                    )
                )
            )
            == 1
        )
        assert list_scratch_files(spark) - files_before
    assert list_scratch_files(spark) <= files_before
