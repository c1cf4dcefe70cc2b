"""Test reports against hand-computed results on small datasets, with a case for each rule."""

from decimal import Decimal as V

from shelfwright.operators.requests import (
    ALL_FILES_PATH,
    ONE_FILE_PATH,
    ONE_RELEASE_PATH,
)
from shelfwright.plans import (
    diagnostics,
    facets,
    holdings,
    indexing,
    inspection,
    logs,
    participants,
    releases,
)
from tests.support.catalogs import timestamp_at, make_published_tables, make_release_row
from tests.support.results import sorted_tuples


def assert_rows(df, columns, *expected):
    assert sorted_tuples(df, *columns.split()) == sorted(expected, key=repr)


def cases(participant_ids, sex=None, tissue=None, source=None, rest=None):
    """Build a document's ``cases`` struct of seven arrays. Unspecified arrays default to ``rest``."""
    return {
        "tissue_source": source or rest,
        "samples": {
            "participant_id": participant_ids,
            "tissue_type": tissue or rest,
            "sample_type": rest,
            "protocol": rest,
        },
        "demographics": {"sex": sex or rest, "age": rest},
    }


def test_flat_rows(spark, catalog):
    tables = make_published_tables(
        "no doi", "multiplied", None, "sunset", "no participant", "no metadata"
    ) | {
        "file_participant": [
            (1, 1),
            (2, 1),
            (2, 1),
            (3, 1),
            (4, 1),
            (5, 9),
            (5, None),
            (6, 1),
            (None, 1),
        ],
        "ar_file_info": [
            *(
                make_release_row(1, None),
                make_release_row(2),
                make_release_row(3),
                make_release_row(3),
            ),
            *(
                make_release_row(4, sunset="2.0"),
                make_release_row(5),
                make_release_row(6, kind=9),
                make_release_row(None),
            ),
        ],
        "doi_files": [(2, 1), (2, 9), (2, None), (None, 1)],
        "doi": [(1, "10.1/x")],
    }
    assert_rows(
        indexing.flat_rows(spark, catalog(**tables)),
        "dl_file_id doi release_version file_size redcap_id platform",
        ("no doi", None, None, 10, "10-1", "Scope"),
        *[("multiplied", "10.1/x", V("1.0"), 20, "10-1", "Scope")] * 2,
        *[("multiplied", None, V("1.0"), 20, "10-1", "Scope")] * 4,
        *[(None, None, V("1.0"), 30, "10-1", "Scope")] * 2,
    )


def test_request_routing(spark, catalog):
    repository_path = "/api/v1/index/repository_index"
    expected_by_request = {
        ("PUT", ALL_FILES_PATH): ("all", None, "ok", None),
        ("get", ALL_FILES_PATH): ("all", None, "bad_method", None),
        ("POST", ALL_FILES_PATH + "/"): ("unknown", None, "not_found", None),
        ("GET", ALL_FILES_PATH.upper()): ("unknown", None, "not_found", None),
        ("GET", repository_path): ("repository", None, "ok", None),
        ("PUT", repository_path): ("repository", None, "bad_method", None),
        ("GET", ONE_FILE_PATH + "a'b "): ("file", "a'b ", "ok", None),
        ("GET", ONE_FILE_PATH): ("unknown", None, "not_found", None),
        ("GET", ONE_FILE_PATH + "a/b"): ("unknown", None, "not_found", None),
        ("PUT", ONE_RELEASE_PATH + "+.25e1"): ("release", "+.25e1", "ok", 2.5),
        ("PUT", ONE_RELEASE_PATH + "1e-999"): ("release", "1e-999", "ok", 0.0),
        ("PUT", ONE_RELEASE_PATH + "1e999"): ("release", "1e999", "bad_version", None),
        ("PUT", ONE_RELEASE_PATH + "nan"): ("release", "nan", "bad_version", None),
        ("PUT", ONE_RELEASE_PATH + "3 "): ("release", "3 ", "bad_version", None),
        ("POST", ONE_RELEASE_PATH + "3"): ("release", "3", "bad_method", None),
    }
    requests = [
        (request_id, timestamp_at(0), *request)
        for request_id, request in enumerate(expected_by_request)
    ] * 2
    assert_rows(
        logs.request_routing(spark, catalog(index_request=requests)),
        "request_id route argument status version_number",
        *(
            (request_id, *expected)
            for request_id, expected in enumerate(expected_by_request.values())
        ),
    )


def test_bulk_log_compact(spark, catalog):
    def make_lines(request_id, minute, operation, index):
        action = (
            request_id,
            1,
            timestamp_at(minute),
            f'{{"{operation}":{{"_index":"{index}","_id":"a"}}}}',
        )
        return (
            [action, (request_id, 2, timestamp_at(99), '{"doc":{}}')]
            if operation == "update"
            else [action]
        )

    log = (
        make_lines(1, 3, "update", "i") * 2
        + make_lines(2, 1, "update", "i")
        + make_lines(3, 2, "delete", "i")
    )
    log += (
        make_lines(4, 0, "update", "I")
        + make_lines(5, 0, "delete", "I")
        + make_lines(6, 9, "update", "I")[:1]
    )
    assert_rows(
        logs.bulk_log_compact(spark, catalog(bulk_line=log)),
        "index_name last_action request_id line_no sent_at n_updates n_deletes updates_since_delete",
        ("i", "update", 1, 1, timestamp_at(3), 2, 1, 1),
        ("I", "delete", 5, 1, timestamp_at(0), 1, 1, 0),
    )


def test_release_file_counts(spark, catalog):
    rows = [
        make_release_row(1),
        make_release_row(1),
        make_release_row(2, sunset="2.0"),
        make_release_row(3),
        make_release_row(4),
        make_release_row(1, None),
    ]
    columns = "release_version file_count live_count n_public_ids is_newest"
    for orphan_rows, is_newest in (([], True), ([make_release_row(99, "2.0")], False)):
        data_dir = catalog(
            **make_published_tables("a", "a", "A", None)
            | {"ar_file_info": rows + orphan_rows}
        )
        counts_df = releases.release_file_counts(spark, data_dir)
        assert_rows(
            counts_df, columns, (V("1.0"), 5, 4, 2, is_newest), (None, 1, 1, 1, False)
        )


def test_release_deletes_and_missed_deletes(spark, catalog):
    rows = [
        make_release_row(1, "2.5", "3.0"),
        make_release_row(1, "2.5", "3.0"),
        make_release_row(2, "2.4", "3.0"),
        make_release_row(2, "3.1"),
    ]
    rows += [
        make_release_row(3, sunset="3.0"),
        make_release_row(5, sunset="2.5"),
        make_release_row(5, sunset="7.0"),
        make_release_row(6, sunset="3.0"),
    ]
    tables = make_published_tables(
        "twice", "live", "shared", "shared", "unreached", None, "unreleased"
    )
    data_dir = catalog(
        **tables
        | {"ar_file_info": rows, "file_cases": [("twice",), ("LIVE",), ("shared",)]}
    )
    assert_rows(
        releases.release_deletes(spark, data_dir),
        "release_version dl_file_id n_actions still_live in_index",
        *((V(version), "twice", 2, False, True) for version in ("2.5", "3.1")),
        *((V(version), "live", 1, True, False) for version in ("2.5", "3.1")),
    )
    assert_rows(
        releases.missed_deletes(spark, data_dir),
        "dl_file_id reason last_sunset in_index",
        ("shared", "shared_id", V("3.0"), True),
        ("unreached", "sunset_not_reached", V("7.0"), False),
    )


def test_release_spans(spark, catalog):
    contiguous_rows = [
        make_release_row(1, "1.0", "2.0"),
        make_release_row(1, "1.0", "2.0"),
        make_release_row(2, "2.0", "3.0"),
        make_release_row(2, "1.1", "1.2"),
    ]
    ignored_rows = [
        make_release_row(1, None),
        make_release_row(1, "3.0", "3.0"),
        make_release_row(1, "3.1", "1.0"),
        make_release_row(3),
    ]
    rows = [
        *contiguous_rows,
        *ignored_rows,
        make_release_row(1, "3.1"),
        make_release_row(2, "9.0", "10.0"),
    ]
    assert_rows(
        releases.release_spans(
            spark,
            catalog(**make_published_tables("a", "a", None) | {"ar_file_info": rows}),
        ),
        "dl_file_id span_no from_version until_version n_rows",
        ("a", 1, V("1.0"), V("3.0"), 4),
        ("a", 2, V("3.1"), None, 2),
    )


def test_release_notes(spark, catalog):
    rows = [
        make_release_row(1, "1.0", "2.0"),
        make_release_row(1, "2.0", "3.5", kind=2),
        make_release_row(2, "3.0", "3.5", kind=3),
    ]
    rows += [
        make_release_row(3, "1.0"),
        make_release_row(3, "2.0"),
        make_release_row(3, "4.0", kind=None),
        make_release_row(4, "2.0"),
    ]
    assert_rows(
        releases.release_notes(
            spark,
            catalog(
                **make_published_tables("a", "a", "steady", None)
                | {"ar_file_info": rows}
            ),
        ),
        "release_version dl_file_id change_type files_before files_after",
        (V("1.0"), "a", "added", 0, 1),
        (V("1.0"), "steady", "added", 0, 1),
        (V("2.0"), "a", "reclassified", 1, 1),
        (V("3.0"), "a", "replaced", 1, 2),
        (V("4.0"), "a", "removed", 2, 0),
    )


def test_index_lookup(spark, catalog):
    lookups = [
        (1, "GET", "it's"),
        (1, "GET", "it's"),
        (2, "POST", "it's"),
        (3, "GET", "it%27s"),
        (4, "GET", "it's/"),
    ]
    requests = [
        (request_id, timestamp_at(0), method, ONE_FILE_PATH + doc_id)
        for request_id, method, doc_id in lookups
    ]
    documents = [
        {"doc_id": "it's", "file_size": " 12", "cases": {"tissue_source": ["North"]}},
        {"doc_id": "unasked"},
    ]
    assert_rows(
        inspection.index_lookup(
            spark, catalog(index_request=requests, file_cases=documents)
        ),
        "doc_id n_requests found file_size cases_tissue_source cases_demographics_sex",
        ("it's", 2, True, " 12", ["North"], None),
        ("it%27s", 1, False, None, None, None),
    )


def test_index_case_slots(spark, catalog):
    ragged_cases = cases(["p", "p", None], sex=[None, "F"], rest=["x"])
    documents = [
        {"doc_id": "a", "cases": ragged_cases},
        {"doc_id": "empty", "cases": cases([])},
        {"doc_id": "null"},
    ]
    assert_rows(
        inspection.index_case_slots(spark, catalog(file_cases=documents)),
        "doc_id position redcap_id sex age_binned is_complete",
        ("a", 1, "p", None, "x", True),
        ("a", 2, "p", "F", None, False),
        ("a", 3, None, None, None, False),
    )


def test_index_document_audit(spark, catalog):
    def make_document(doc_id, **overrides):
        valid_cases = cases(
            ["p", None, "p"], source=["North", "", None], rest=["x"] * 3
        )
        defaults = {
            "file_id": doc_id,
            "file_name": f"{doc_id}_x",
            "dois": [None, None, "d", "D"],
            "cases": valid_cases,
        }
        return {"doc_id": doc_id} | defaults | overrides

    documents = [
        make_document("sound"),
        make_document("a%", file_id="A%", file_name="ab_x"),
        make_document(
            "b",
            dois=["d", "d"],
            cases=cases([None], source=["North", "north"], rest=["x"]),
        ),
        {"doc_id": "null"},
    ]
    assert_rows(
        inspection.index_document_audit(spark, catalog(file_cases=documents)),
        "doc_id problem",
        *(("a%", problem) for problem in ("id_mismatch", "name_without_id")),
        *(
            ("b", problem)
            for problem in (
                "no_participants",
                "uneven_lists",
                "repeated_doi",
                "several_tissue_sources",
            )
        ),
        *(
            ("null", problem)
            for problem in ("id_mismatch", "name_without_id", "no_participants")
        ),
    )


def test_cohort_file_manifest(spark, catalog):
    disease = "Chronic Disease"
    documents = [
        {
            "doc_id": "all",
            "access": "open",
            "cases": cases(["b", "B", "b", None], ["Female"] * 4, [disease] * 4),
        },
        {
            "doc_id": "short",
            "access": "open",
            "cases": cases(None, ["Female"], [disease, disease]),
        },
        {
            "doc_id": "crossed",
            "access": "open",
            "cases": cases(["a", "b"], ["Female", "Male"], ["Healthy", disease]),
        },
        {
            "doc_id": "closed",
            "access": "Open",
            "cases": cases(["a"], ["Female"], [disease]),
        },
    ]
    assert_rows(
        inspection.cohort_file_manifest(spark, catalog(file_cases=documents)),
        "doc_id n_matching study_ids only_cohort",
        ("all", 4, ["B", "b"], True),
        ("short", 1, [], False),
    )


def test_participant_id_collisions(spark, catalog):
    participant_rows = list(
        enumerate(["A-1", "a 1", "A-1", "É1", "é1", "-", " ", None, None], 1)
    )
    links = [(1, 1), (1, 1), (2, 1), (None, 2)]
    assert_rows(
        participants.participant_id_collisions(
            spark, catalog(participant=participant_rows, file_participant=links)
        ),
        "participant_id redcap_id bare_id group_size first_participant_id exact_twin n_files",
        (1, "A-1", "a1", 3, 1, True, 2),
        (2, "a 1", "a1", 3, 1, False, 0),
        (3, "A-1", "a1", 3, 1, True, 0),
    )


def test_unindexed_live_files(spark, catalog):
    tables = make_published_tables("a", "a", "b", None, "sunset") | {
        "file_participant": [(1, 1), (1, 9), (2, 9), (3, 1)],
        "ar_file_info": [
            *(
                make_release_row(1),
                make_release_row(1, kind=9),
                make_release_row(2),
                make_release_row(3, kind=9),
            ),
            *(
                make_release_row(3, sunset="2.0"),
                make_release_row(4),
                make_release_row(5, sunset="2.0"),
            ),
        ],
    }
    assert_rows(
        diagnostics.unindexed_live_files(spark, catalog(**tables)),
        "file_id dl_file_id no_public_id no_participant no_metadata covered_by_other",
        (2, "a", False, True, False, True),
        (3, "b", False, False, True, False),
        (4, None, True, True, False, False),
    )


def test_first_row_conflicts(spark, catalog):
    tables = make_published_tables("a", "a") | {
        "data_file": [(1, "a", "name", 10), (2, "a", "name", 9)],
        "metadata_type": [(1, "open"), (2, ""), (3, None)],
        "ar_file_info": [
            make_release_row(1, "1.0", kind=1),
            make_release_row(1, None, kind=2),
            make_release_row(2, kind=3),
        ],
        "doi_files": [(2, 1), (2, 2), (2, 3)],
    }
    assert_rows(
        diagnostics.first_row_conflicts(spark, catalog(**tables)),
        "doc_id field kept_value hidden_values n_hidden_rows",
        ("a", "access", "", [None, "open"], 4),
        ("a", "file_size", "10", ["9"], 3),
    )


def test_shared_id_versions(spark, catalog):
    files = [
        (7, "a", "", None),
        (1, "a", "", 10),
        (3, "a", "", 4),
        (4, "a ", "", 1),
        (5, None),
        (6, None),
    ]
    data_dir = catalog(
        data_file=files,
        ar_file_info=[
            make_release_row(1, sunset="2.0"),
            make_release_row(3),
            make_release_row(3),
        ],
    )
    assert_rows(
        diagnostics.shared_id_versions(spark, data_dir),
        "file_id n_versions version_no replaced_by size_change is_live",
        (1, 3, 1, 3, None, False),
        (3, 3, 2, 7, -6, True),
        (7, 3, 3, None, None, False),
    )


def test_duplicate_uploads(spark, catalog):
    duplicates = [
        ("z", "z_scan", 5),
        ("b", "scan", 5),
        ("b", "b_scan", 5),
        ("c", "c_scan", 5),
    ]
    excluded = [
        ("d", "z_scan", 5),
        ("e", "Scan", 5),
        ("f", "scan", 6),
        ("f", "scan", 6),
        (None, "scan", 5),
    ]
    excluded += [("g", "g_", 5), ("h", "", 5), ("i", "zero", 0), ("j", "zero", 0)]
    files = [(file_id, *file) for file_id, file in enumerate(duplicates + excluded)]
    assert_rows(
        diagnostics.duplicate_uploads(spark, catalog(data_file=files)),
        "base_name file_size n_public_ids n_files original_id spare_bytes",
        ("scan", 5, 3, 4, "z", 10),
    )


def test_facet_counts(spark, catalog):
    data_dir = catalog(
        data_file=[(1, "a", "", 10), (2, "b", "", -1), (3, "c", "", 5)],
        file_participant=[(1, 1), (1, 1), (1, 2), (2, 2), (3, 3)],
        participant=[
            {"participant_id": 1, "redcap_id": "p"},
            {"participant_id": 2, "sex": "F"},
            (3, ""),
        ],
        metadata_type=[(1, "open"), (2, "Open")],
        ar_file_info=[
            make_release_row(1),
            make_release_row(2),
            make_release_row(3, "2.0", kind=2),
        ],
        doi_files=[(1, 1), (2, 2)],
        doi=[(1, "d"), (2, "D")],
    )
    assert_rows(
        facets.facet_counts(spark, data_dir),
        "facet facet_value n_documents total_bytes value_rank",
        ("access", "open", 2, 10, 1),
        ("access", "Open", 1, 5, 2),
        ("dois", "D", 1, 0, 1),
        ("dois", "d", 1, 10, 2),
        ("redcap_id", "p", 1, 10, 1),
        ("sex", "F", 2, 10, 1),
        ("release_version", "Recently Released", 1, 5, 1),
    )


def test_repository_sorted_positions(spark, catalog):
    prefix = "x" * 37
    data_dir = catalog(
        data_file=[(1, "a", prefix + "9"), (2, "b", prefix), (3, "C", prefix + "10")],
        file_participant=[(1, 2), (2, 1), (2, 1), (3, 1)],
        participant=[(1, "N-1"), (2, None)],
        metadata_type=[(1, "open", ""), (2, "open", "Zeta")],
        ar_file_info=[
            make_release_row(1),
            make_release_row(2, kind=2),
            make_release_row(3),
        ],
    )
    positions_df = facets.repository_sorted_positions(spark, data_dir)
    assert_rows(
        positions_df,
        "file_id by_participant by_name by_platform",
        ("a", 3, 2, 3),
        ("b", 1, 3, 1),
        ("C", 2, 1, 2),
    )


def test_data_availability_matrix(spark, catalog):
    tables = make_published_tables("a", "b", None) | {
        "participant": [
            (1, "", "", "Acute"),
            (2, "", "", ""),
            (3,),
            (4, "", "", "Unseen"),
        ],
        "file_participant": [(1, 1), (1, 1), (2, 1), (1, 2), (1, 3), (3, 4)],
    }
    columns = "experimental_strategy access tissue_type n_participants n_documents"
    by_tissue = [("Acute", 1, 2), ("(none)", 2, 1), (None, 3, 2)]
    assert_rows(
        facets.data_availability_matrix(spark, catalog(**tables)),
        columns,
        *(
            (strategy, access, *cell)
            for strategy in ("Imaging", None)
            for access in ("open", None)
            for cell in by_tissue
        ),
    )
    assert_rows(
        facets.data_availability_matrix(spark, catalog()),
        columns,
        (None, None, None, 0, 0),
    )


def test_doi_manifest(spark, catalog):
    data_dir = catalog(
        data_file=[
            (1, "a", "", 10),
            (2, "a", "", 5),
            (3, None, "", -1),
            (4, None),
            (5, "A"),
        ],
        ar_file_info=[
            make_release_row(1),
            make_release_row(1),
            make_release_row(2, sunset="2.0"),
            make_release_row(4),
        ],
        doi=[(1, "d "), (2, None)],
        doi_files=[(1, 1), (1, 1), (2, 1), (3, 1), (5, 1), (99, 1), (99, 2)],
        participant=[(1,), (2,)],
        file_participant=[(1, 1), (2, 1), (3, 2), (3, 9)],
    )
    assert_rows(
        holdings.doi_manifest(spark, data_dir),
        "doi_id doi n_files n_live n_replaced n_unavailable total_bytes n_participants",
        (1, "d ", 4, 1, 1, 2, 15, 2),
        (2, None, 0, 0, 0, 0, 0, 0),
    )


def test_similar_doi_pairs(spark, catalog):
    file_ids_by_doi = {
        1: [1, 2, 3, 4, 5],
        2: [1, 2, 3, 4, 4, 99, None],
        3: [1, 2, 3, 4],
        4: [1, 2, 3],
    }
    file_ids_by_doi |= {5: [99], 6: [99], 9: [1, 2, 3]}
    data_dir = catalog(
        data_file=[(file_id,) for file_id in range(1, 6)],
        doi=[(doi_id,) for doi_id in range(1, 7)],
        doi_files=[
            (file_id, doi_id)
            for doi_id, file_ids in file_ids_by_doi.items()
            for file_id in file_ids
        ],
    )
    columns = "doi_id_a doi_id_b n_shared n_either similarity"
    exact_match = (2, 3, 4, 4, 1.0)
    assert_rows(
        holdings.similar_doi_pairs(spark, data_dir),
        columns,
        (1, 2, 4, 5, 0.8),
        (1, 3, 4, 5, 0.8),
        exact_match,
    )
    assert_rows(
        holdings.similar_doi_pairs(spark, data_dir, threshold=0.8000001),
        columns,
        exact_match,
    )


def test_package_summary(spark, catalog):
    files = [
        (1, "a", "", 10, "p"),
        (2, "b", "", -1, "p"),
        (3, "a", "", 7, "p"),
        (4, "d", "", 1, "p"),
    ]
    data_dir = catalog(
        data_file=[*files, (5, "e", "", 1, ""), (6, "f", "", None, None)],
        ar_file_info=[
            make_release_row(1, "2.0"),
            make_release_row(1, "2.0"),
            make_release_row(2),
            make_release_row(3, "10.0", "11.0"),
            make_release_row(6, None),
        ],
        file_cases=[("a",), ("B",)],
    )
    assert_rows(
        holdings.package_summary(spark, data_dir),
        "package_id n_files n_released n_live n_searchable live_bytes first_release last_release",
        ("p", 4, 3, 2, 1, 10, V("1.0"), V("10.0")),
        ("", 1, 0, 0, 0, 0, None, None),
        (None, 1, 1, 1, 0, 0, None, None),
    )


def test_package_lineage(spark, catalog):
    uploads = [
        ("x", "A"),
        ("y", "A"),
        ("x", ""),
        ("x", "B"),
        ("y", "C"),
        ("x", "C"),
        ("x", "A"),
    ]
    uploads += [(None, "C"), (None, "D")]
    files = [
        (file_id, public_id, "", 1, package_id)
        for file_id, (public_id, package_id) in enumerate(uploads)
    ]
    assert_rows(
        holdings.package_lineage(spark, catalog(data_file=files)),
        "package_id successor final_package hops",
        ("A", "B", "C", 2),
        ("B", "C", "C", 1),
        ("C", None, "C", 0),
        ("D", None, "D", 0),
    )
