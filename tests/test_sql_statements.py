"""Tests that each job with a reference SQL query returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwright.plans import (
    corrections,
    corrections_sql,
    diagnostics,
    diagnostics_sql,
    exports,
    exports_sql,
    facets,
    facets_sql,
    holdings,
    holdings_sql,
    indexing,
    indexing_sql,
    inspection,
    inspection_sql,
    intake,
    intake_sql,
    lifecycle,
    logs,
    logs_sql,
    maintenance,
    maintenance_sql,
    models,
    models_sql,
    participants,
    participants_sql,
    recovery,
    recovery_sql,
    releases,
    releases_sql,
)
from shelfwright.streaming import (
    documents,
    documents_sql,
    monitors,
    monitors_sql,
    payloads,
)
from tests.support.catalogs import write_catalog
from tests.support.results import assert_same_rows, collect_rows, run_sql

SQL_BY_JOB = {
    indexing.flat_rows: indexing_sql.FLAT_ROWS,
    indexing.index_build: indexing_sql.BUILT_INDEX,
    indexing.index_rollback: indexing_sql.ROLLED_BACK_INDEX,
    indexing.index_sync_all: indexing_sql.INDEX_AFTER_FULL_RUN,
    indexing.index_sync_file: indexing_sql.INDEX_AFTER_FILE_RUNS,
    indexing.index_sync_release: indexing_sql.INDEX_AFTER_RELEASE_RUN,
    indexing.release_backfill: indexing_sql.BACKFILLED_INDEX,
    exports.change_set_export: exports_sql.FULL_RUN_ACTIONS,
    exports.repository_export: exports_sql.EXPORTED_DOCUMENTS,
    exports.repository_export_by_release: exports_sql.REPOSITORY_DOCUMENTS_BY_RELEASE,
    exports.repository_array_export: exports_sql.REPOSITORY_ARRAYS,
    exports.dump_all: exports_sql.FULL_DUMP,
    exports.dump_release: exports_sql.RELEASE_DUMP,
    recovery.index_sync_preview: recovery_sql.FULL_RUN_OUTCOMES,
    recovery.index_repair: recovery_sql.REPAIRED_INDEX,
    maintenance.index_copy: maintenance_sql.COPIED_INDEX,
    maintenance.index_retype_file_size: maintenance_sql.INDEX_WITH_NUMERIC_SIZES,
    maintenance.index_doi_to_array: maintenance_sql.INDEX_WITH_DOI_LISTS,
    maintenance.index_orphan_purge: maintenance_sql.PURGED_DOCUMENTS,
    lifecycle.index_backup: maintenance_sql.COPIED_INDEX,
    inspection.index_mapping_profile: inspection_sql.FIELD_PROFILES,
    inspection.index_lookup: inspection_sql.REQUESTED_DOCUMENTS,
    inspection.index_case_slots: inspection_sql.CASE_SLOTS,
    inspection.index_document_audit: inspection_sql.DOCUMENT_PROBLEMS,
    inspection.index_drift: inspection_sql.INDEX_DRIFT,
    inspection.cohort_file_manifest: inspection_sql.COHORT_FILES,
    intake.staging_snapshot: intake_sql.COLUMN_PROFILES,
    intake.staging_link_audit: intake_sql.LINK_COUNTS,
    logs.request_routing: logs_sql.ROUTED_REQUESTS,
    logs.bulk_log_parse: logs_sql.LINE_KINDS,
    logs.bulk_log_apply: logs_sql.INDEX_AFTER_LOG,
    logs.bulk_log_apply_all: logs_sql.DOCUMENTS_PER_INDEX,
    logs.bulk_log_compact: logs_sql.LAST_ACTIONS,
    logs.bulk_item_results: logs_sql.ACTION_OUTCOMES,
    corrections.participant_decode: corrections_sql.DECODED_CHANGES,
    corrections.participant_merge: corrections_sql.MERGED_PARTICIPANTS,
    corrections.participant_change_reindex: corrections_sql.CHANGED_DOCUMENTS,
    corrections.participant_withdrawal_scrub: corrections_sql.SCRUBBED_DOCUMENTS,
    participants.participant_documents: participants_sql.PARTICIPANT_SUMMARIES,
    participants.participant_id_collisions: participants_sql.COLLIDING_STUDY_IDS,
    releases.release_file_counts: releases_sql.RELEASE_FILE_COUNTS,
    releases.release_deletes: releases_sql.DELETES_BY_RELEASE,
    releases.missed_deletes: releases_sql.MISSED_DELETES,
    releases.release_spans: releases_sql.AVAILABILITY_SPANS,
    releases.release_notes: releases_sql.RELEASE_NOTES,
    diagnostics.unindexed_live_files: diagnostics_sql.UNINDEXED_LIVE_FILES,
    diagnostics.first_row_conflicts: diagnostics_sql.HIDDEN_VALUES,
    diagnostics.document_fanout: diagnostics_sql.DOCUMENT_FANOUT,
    diagnostics.shared_id_versions: diagnostics_sql.SHARED_ID_VERSIONS,
    diagnostics.duplicate_uploads: diagnostics_sql.DUPLICATE_UPLOADS,
    facets.facet_counts: facets_sql.FACET_COUNTS,
    facets.facet_filtered_counts: facets_sql.FILTERED_FACET_COUNTS,
    facets.repository_sorted_positions: facets_sql.SORTED_POSITIONS,
    facets.data_availability_matrix: facets_sql.AVAILABILITY_MATRIX,
    holdings.doi_manifest: holdings_sql.DATA_SET_SUMMARIES,
    holdings.similar_doi_pairs: holdings_sql.SIMILAR_DATA_SETS,
    holdings.package_summary: holdings_sql.PACKAGE_SUMMARIES,
    holdings.package_lineage: holdings_sql.PACKAGE_LINEAGE,
    models.strategy_association_rules: models_sql.STRATEGY_RULES,
    documents.stream_file_requests_sync: documents_sql.INDEX_AFTER_FILE_REQUESTS,
    documents.stream_link_documents: indexing_sql.BUILT_INDEX,
    documents.stream_release_documents: exports_sql.EXPORTED_DOCUMENTS,
    documents.stream_participant_reindex: corrections_sql.CORRECTED_INDEX,
    payloads.stream_bulk_apply: logs_sql.INDEX_AFTER_LOG,
    monitors.stream_release_counts: monitors_sql.RUNNING_RELEASE_COUNTS,
    monitors.stream_request_rates: monitors_sql.HOURLY_REQUEST_RATES,
    monitors.stream_request_debounce: monitors_sql.REQUEST_BURSTS,
    monitors.stream_request_delivery: monitors_sql.REQUEST_DELIVERIES,
}

JOBS_REQUIRING_RELEASE = (
    indexing.index_sync_all,
    indexing.index_sync_file,
    recovery.index_sync_preview,
)

CASES = [
    pytest.param(job, data, id=f"{job.__name__}-{data}")
    for job in SQL_BY_JOB
    for data in ("sample", "messy", "empty")
    if data != "empty" or job not in JOBS_REQUIRING_RELEASE
]


@pytest.fixture(scope="module")
def folders(sample_data, messy_dir, tmp_path_factory):
    empty_dir = write_catalog(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(sample_data / "sf0.001"),
        "messy": messy_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since one small job leaves most cores idle."""

    def run_job(job, data):
        # Exclude the payload text because its whitespace and escaping are unspecified.
        return collect_rows(job(spark, folders[data]).drop("payload_text"))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "data"), CASES)
def test_job_matches_reference_sql(results, folders, job, data):
    expected = run_sql(folders[data], SQL_BY_JOB[job])
    assert_same_rows(results[job, data].result(), expected)
    assert expected or data == "empty"
