"""DuckDB SQL reference queries for the index reports."""

from shelfwright.functions.nested import leaf_types
from shelfwright.operators.documents import FIRST_ROW_FIELDS
from shelfwright.plans.indexing_sql import BUILT_INDEX, STORED_INDEX
from shelfwright.plans.logs_sql import ROUTED_REQUESTS
from shelfwright.schemas import CASE_LISTS, STORED_DOCUMENT_SCHEMA, TEXT

_LENGTHS = ", ".join(f"coalesce(len({path}), 0)" for path in CASE_LISTS)

FIELD_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{path}' AS field, '{dtype.simpleString()}' AS field_type,
           (SELECT count(*) FROM file_cases) AS n_documents,
           count(DISTINCT doc_id) AS n_filled, count(DISTINCT value) AS n_distinct
    FROM (SELECT doc_id, {path if dtype == TEXT else f"unnest({path})"} AS value FROM file_cases)
    WHERE value IS NOT NULL"""
    for path, dtype in leaf_types(STORED_DOCUMENT_SCHEMA).items()
)

REQUESTED_DOCUMENTS = f"""
    SELECT *, stored.doc_id IS NOT NULL AS found
    FROM (SELECT argument AS doc_id, count(*) AS n_requests FROM ({ROUTED_REQUESTS}) WHERE route = 'file' GROUP BY ALL)
    LEFT JOIN ({STORED_INDEX}) stored USING (doc_id)"""

CASE_SLOTS = f"""
    SELECT doc_id, place::INTEGER AS position, place <= least({_LENGTHS}) AS is_complete,
           {", ".join(f"{path}[place] AS {name}" for path, name in CASE_LISTS.items())}
    FROM (SELECT doc_id, cases, unnest(generate_series(1, greatest({_LENGTHS}))) AS place FROM file_cases)"""

_PROBLEM_CONDITIONS = {
    "id_mismatch": "file_id IS DISTINCT FROM doc_id",
    "name_without_id": "file_name IS NULL OR NOT starts_with(file_name, doc_id || '_')",
    "no_participants": "coalesce(list_count(cases.samples.participant_id), 0) = 0",
    "uneven_lists": f"least({_LENGTHS}) < greatest({_LENGTHS})",
    "repeated_doi": "list_count(dois) > list_unique(dois)",
    "several_tissue_sources": "list_unique([s FOR s IN cases.tissue_source IF s <> '']) > 1",
}
DOCUMENT_PROBLEMS = " UNION ALL ".join(
    f"SELECT doc_id, '{problem}' AS problem FROM file_cases WHERE {condition}"
    for problem, condition in _PROBLEM_CONDITIONS.items()
)

_AS_SET = "list_sort(list_distinct(coalesce({}, [])))"
_DIFF_CONDITIONS = {
    name: f"s.{name} IS DISTINCT FROM b.{name}::VARCHAR" for name in FIRST_ROW_FIELDS
} | {
    name: f"{_AS_SET.format('s.' + column)} <> {_AS_SET.format('b.' + column)}"
    for name, column in {
        "dois": "dois",
        "participant_id": "cases_samples_participant_id",
    }.items()
}
_DIFFERING_NAMES = ", ".join(
    f"if({condition}, '{name}', NULL)" for name, condition in _DIFF_CONDITIONS.items()
)
INDEX_DRIFT = f"""
    SELECT doc_id,
           if(s.doc_id = b.doc_id, list_sort(list_distinct([{_DIFFERING_NAMES}])), []) AS changed_fields,
           CASE WHEN s.doc_id IS NULL THEN 'missing' WHEN b.doc_id IS NULL THEN 'orphan'
                WHEN len(changed_fields) > 0 THEN 'stale' ELSE 'same' END AS status
    FROM ({STORED_INDEX}) s FULL JOIN ({BUILT_INDEX}) b USING (doc_id)"""

COHORT_FILES = f"""
    SELECT doc_id, file_name, count(*) AS n_matching, list_sort(list_distinct(list(redcap_id))) AS study_ids,
           count(*) = max(greatest(len(cases.demographics.sex), len(cases.samples.tissue_type))) AS only_cohort
    FROM ({CASE_SLOTS}) JOIN file_cases USING (doc_id)
    WHERE access = 'open' AND sex = 'Female' AND tissue_type = 'Chronic Disease'
    GROUP BY ALL"""
