"""Tests for participant corrections, withdrawals and sharing groups."""

import pytest

from shelfwright.errors import VerificationError
from shelfwright.functions.encoding import (
    decode_or_fail,
    decode_or_null,
    undecodable_columns,
)
from shelfwright.functions.nested import flatten
from shelfwright.plans import corrections, corrections_sql
from shelfwright.plans.indexing_sql import BUILT_INDEX, STORED_INDEX
from shelfwright.plans.participants import participant_sharing_groups
from shelfwright.plans.participants_sql import PARTICIPANTS_BY_LIVE_FILE
from shelfwright.schemas import PARTICIPANT_FIELDS
from shelfwright.storage.workspace import Workspace
from tests.support.brute_force import find_connected_components
from tests.support.catalogs import (
    timestamp_at,
    make_published_tables,
    read_rows,
    make_release_row,
)
from tests.support.messy import BAD_BYTES
from tests.support.results import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    run_sql,
    sorted_tuples,
)


def get_undecodable_changes(changes):
    unique_changes = {change["change_id"]: change for change in changes}.values()
    return [
        change
        for change in unique_changes
        if any(change[name] in BAD_BYTES for name in PARTICIPANT_FIELDS)
    ]


def test_decodes_valid_utf8_and_quarantines_invalid_rows(
    spark, messy, messy_dir, work_dir
):
    decoded_by_id = rows_by_key(
        corrections.participant_decode(spark, messy_dir, work_dir), "change_id"
    )
    for change in messy["participant_change"]:
        for name in PARTICIPANT_FIELDS:
            is_decodable = change[name] is not None and change[name] not in BAD_BYTES
            assert decoded_by_id[change["change_id"]][name] == (
                change[name].decode() if is_decodable else None
            )
    quarantine = Workspace(spark, work_dir).quarantine("undecodable_participant_change")
    assert_same_rows(
        quarantine.read().drop("bad_columns"),
        get_undecodable_changes(messy["participant_change"]),
    )


def test_decodes_all_binary_columns_regardless_of_name(spark):
    # The second column is deliberately invalid UTF-8.
    df = spark.sql("SELECT X'C3A9' AS good, X'E9' AS bad, 1 AS number")
    decoded_df = decode_or_null(df.withColumn("names", undecodable_columns(df)))
    assert collect_rows(decoded_df) == [
        {"good": "é", "bad": None, "number": 1, "names": ["bad"]}
    ]
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        decode_or_fail(df).collect()


def test_participant_merge_is_idempotent(spark, messy, messy_dir, work_dir):
    workspace = Workspace(spark, work_dir)
    merged_df = corrections.participant_merge(spark, messy_dir, work_dir)
    version = workspace.table("participant").current()
    assert_same_rows(workspace.table("participant").read(), merged_df.drop("status"))
    invalid_changes = [
        change
        for change in get_undecodable_changes(messy["participant_change"])
        if not change["withdrawn"]
    ]
    assert_same_rows(
        workspace.quarantine("participant_change").read().drop("bad_columns"),
        invalid_changes,
    )

    rerun_df = corrections.participant_merge(spark, messy_dir, work_dir)
    assert set(sorted_tuples(rerun_df, "status")) == {("unchanged",)}
    assert workspace.table("participant").current() == version


def test_applying_change_set_produces_corrected_index(spark, messy_dir):
    documents = rows_by_key(run_sql(messy_dir, BUILT_INDEX))
    for doc_id, change in rows_by_key(
        corrections.participant_change_reindex(spark, messy_dir)
    ).items():
        documents[doc_id] = None if change.pop("action") == "delete" else change
    assert_same_rows(
        filter(None, documents.values()),
        run_sql(messy_dir, corrections_sql.CORRECTED_INDEX),
    )


def test_replacing_participant_with_identical_values_changes_no_documents(
    spark, catalog
):
    tables = make_published_tables("a") | {"file_participant": [(1, 1), (1, 2)]}
    encoded_fields = [text.encode() for text in tables["participant"][0][1:]]
    changes = [
        (1, 1, timestamp_at(0), True),
        (2, 2, timestamp_at(0), False, *encoded_fields),
    ]
    assert corrections.participant_change_reindex(
        spark, catalog(**tables, participant_change=changes)
    ).isEmpty()


def test_scrub_modifies_only_stored_case_arrays(spark, messy_dir, work_dir):
    changes = rows_by_key(
        corrections.participant_withdrawal_scrub(spark, messy_dir, work_dir).drop(
            "slots_removed"
        )
    )
    expected = rows_by_key(run_sql(messy_dir, STORED_INDEX))
    for doc_id, change in changes.items():
        expected[doc_id] = (
            None if change.pop("action") == "delete" else expected[doc_id] | change
        )
    (index_dir,) = Workspace(spark, work_dir).index().current().folders.values()
    assert_same_rows(
        flatten(spark.read.parquet(index_dir)), filter(None, expected.values())
    )


def test_scrub_fails_if_withdrawn_id_remains(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(
        corrections, "_with_scrubbed_cases", lambda stored_df, scrubbed_df: stored_df
    )
    with pytest.raises(VerificationError, match="withdrawn"):
        corrections.participant_withdrawal_scrub(spark, messy_dir)


@pytest.mark.parametrize("data", ["messy", "sparse", "sf0.01", "empty"])
def test_sharing_groups_match_brute_force_connected_components(
    spark, messy_dir, sample_data, catalog, data
):
    participants_by_file = {
        1: [3, 2, 2, 99],
        2: [4, 99],
        3: [4, 5],
        4: [1, 3],
        9: [5, 6],
    }
    sparse_tables = make_published_tables("a", "b", "c", "d") | {
        "participant": [(key,) for key in range(1, 8)],
        "file_participant": [
            (file_id, key)
            for file_id, keys in participants_by_file.items()
            for key in keys
        ],
        "ar_file_info": [
            make_release_row(1),
            make_release_row(2),
            make_release_row(3, sunset="2.0"),
            make_release_row(4, kind=None),
            make_release_row(9),
        ],
    }
    data_dirs = {
        "messy": messy_dir,
        "sparse": catalog(**sparse_tables),
        "empty": catalog(),
    }
    data_dir = data_dirs.get(data, str(sample_data / data))
    files = run_sql(data_dir, PARTICIPANTS_BY_LIVE_FILE)
    participant_ids = [
        row["participant_id"] for row in read_rows(data_dir, "participant")
    ]
    expected = [
        {
            "participant_id": participant_id,
            "group_id": min(group),
            "n_participants": len(group),
            "n_files": sum(file["people"][0] in group for file in files),
        }
        for participant_id, group in find_connected_components(
            participant_ids, [file["people"] for file in files]
        ).items()
    ]
    assert_same_rows(participant_sharing_groups(spark, data_dir), expected)
