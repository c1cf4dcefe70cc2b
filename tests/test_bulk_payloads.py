"""Tests for parsing, applying and repacking the bulk payload log."""

import json
from itertools import groupby

import pytest

from shelfwright.operators import ordering
from shelfwright.plans import logs, logs_sql
from shelfwright.storage.workspace import Workspace
from shelfwright.streaming.payloads import stream_bulk_apply
from tests.support.brute_force import InMemoryIndex, parse_logged_actions
from tests.support.catalogs import timestamp_at, read_rows, write_catalog
from tests.support.results import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    run_sql,
    sorted_tuples,
)
from tests.support.stops import stopping_at

DELETE = '{"delete":{"_index":"file_cases","_id":"a"}}'
UPDATE = '{"update":{"_index":"file_cases","_id":"a"}}'

# Most of these lines are deliberately corrupted for the test.
LINE_KINDS = {
    f" {DELETE}\t\r": "delete",
    '{"\\u0064elete":{"_id":"\\ud83d\\ude00","_index":"","routing":1}}': "delete",
    '{"delete":{"_index":"file_cases","_id":"a","_id":"b"}}': "delete",
    UPDATE: "update_without_document",
    '{"doc":{}}': "stray_document",
    '{"doc":{"b":null,"a":1,"b":2,"B":[]},"delete":{"_index":"i","_id":"a"}}': "stray_document",
    '{"delete":{"_index":"i","_id":"a"},"delete":{"_index":"i","_id":"b"}}': "delete",
    '{"delete":{"_index":"i","_id":"a","_id":7}}': "malformed",
    DELETE.replace("}}", f',"wide":{"9" * 1500}}}}}'): "delete",
    '{"doc":{"a":1,"a":2}}}': "malformed",
    '{"doc":{"a":1,"a":2}},"seal":0': "malformed",
    "": "blank",
    " ": "malformed",
    DELETE + "}": "malformed",
    DELETE + "]": "malformed",
    DELETE + ",1]": "malformed",
    DELETE + DELETE: "malformed",
    DELETE + "// note": "malformed",
    "\ufeff" + DELETE: "malformed",
    DELETE.replace('"', "'"): "malformed",
    DELETE.replace("delete", "Delete"): "malformed",
    DELETE.replace("delete", "index"): "malformed",
    DELETE.replace('"a"', '"a",'): "malformed",
    DELETE.replace('"a"', "null"): "malformed",
    DELETE.replace('"a"', '"a\tb"'): "malformed",
    DELETE.replace('"a"', '"a\\x"'): "malformed",
    json.dumps(DELETE): "malformed",
    f"[{DELETE}]": "malformed",
    '{"doc":null}': "malformed",
    '{"doc":[]}': "malformed",
    '{"doc":{"file_size":NaN}}': "malformed",
    '{"doc":{"file_size":012}}': "malformed",
}


def payload(*texts):
    return [
        (1, line_no, timestamp_at(0), text) for line_no, text in enumerate(texts, 1)
    ]


def updates(*documents):
    return [
        line for document in documents for line in (UPDATE, f'{{"doc":{document}}}')
    ]


@pytest.fixture(scope="module")
def single_lines(spark, tmp_path_factory):
    lines = [
        (request_id, 1, timestamp_at(0), text)
        for request_id, text in enumerate(LINE_KINDS)
    ]
    parsed_df = logs.bulk_log_parse(
        spark, write_catalog(tmp_path_factory.mktemp("data"), bulk_line=lines)
    )
    return {
        lines[request_id][-1]: row
        for request_id, row in rows_by_key(parsed_df, "request_id").items()
    }


@pytest.mark.parametrize(
    ("text", "kind"), LINE_KINDS.items(), ids=lambda value: value[:80]
)
def test_line_must_be_exactly_one_json_object(single_lines, text, kind):
    assert single_lines[text]["kind"] == kind


def test_parse_unescapes_ids_and_deduplicates_field_names(single_lines):
    rows = list(single_lines.values())
    assert {row["doc_id"] for row in rows if row["kind"] == "delete"} == {
        "a",
        "b",
        "😀",
    }
    assert sorted(
        row["doc_fields"] for row in rows if row["kind"] == "stray_document"
    ) == [[], ["B", "a", "b"]]


def test_every_line_is_stored_as_action_or_quarantined_with_raw_text(
    spark, messy, messy_dir, work_dir
):
    logs.bulk_log_parse(spark, messy_dir, work_dir)
    workspace = Workspace(spark, work_dir)
    columns = ("request_id", "line_no", "line_text")
    actions_df = workspace.table("bulk_actions").read()
    documents_df = actions_df.where("action = 'update'").selectExpr(
        "request_id", "line_no + 1", "doc_text"
    )
    stored_df = (
        workspace.quarantine("bulk_line")
        .read()
        .select(*columns)
        .union(actions_df.select(*columns))
        .union(documents_df)
    )
    assert sorted_tuples(actions_df, *columns) == sorted_tuples(
        parse_logged_actions(messy["bulk_line"]), *columns
    )
    assert sorted_tuples(stored_df, *columns) == sorted(
        set(sorted_tuples(messy["bulk_line"], *columns)), key=repr
    )


def test_log_apply_matches_sequential_replay(
    spark, messy, messy_dir, work_dir, many_partitions
):
    expected = (
        InMemoryIndex(messy["file_cases"])
        .apply(parse_logged_actions(messy["bulk_line"]))
        .rows()
    )
    with stopping_at("file_cases"):
        logs.bulk_log_apply(spark, messy_dir, work_dir)
    for _ in range(2):
        assert_same_rows(logs.bulk_log_apply(spark, messy_dir, work_dir), expected)


@pytest.mark.parametrize("job", [logs.bulk_log_apply, stream_bulk_apply])
def test_very_long_lines_are_applied(spark, catalog, job):
    long_text = {
        "access": "controlled",
        "curator_note": "n" * 21_000_000,
        "file_size": 1.2e30,
    }
    long_list = {
        "platform": None,
        "cases": {"samples": {"protocol": ["p" * 1_000] * 141_000}},
    }
    lines = payload(*updates(json.dumps(long_text), json.dumps(long_list)))
    stored = [
        {
            "doc_id": "a",
            "access": "open",
            "platform": "Scope",
            "cases": {"tissue_source": ["North"]},
        }
    ]
    result_df = job(spark, catalog(file_cases=stored, bulk_line=lines)).selectExpr(
        "access",
        "platform",
        "cases_tissue_source",
        "file_size",
        "length(curator_note)",
        "size(cases_samples_protocol)",
    )
    assert tuple(result_df.first()) == (
        "controlled",
        None,
        ["North"],
        "12" + "0" * 29,
        21_000_000,
        141_000,
    )


@pytest.mark.parametrize(
    "document",
    [json.dumps({"n" * 60_000: 1}), f'{{"a":{"[" * 1500}{"]" * 1500}}}'],
    ids=["long name", "deep"],
)
def test_line_exceeding_parser_limits_fails_job(spark, catalog, document):
    with pytest.raises(Exception, match="too long to parse"):
        logs.bulk_log_parse(spark, catalog(bulk_line=payload(*updates(document))))


def test_duplicate_json_keys_use_last_value_without_changing_session_config(
    spark, catalog
):
    lines = payload(
        *updates(
            '{"access":"a","access":"b","file_size":1,"file_size":12.0,"dois":[1,null]}'
        )
    )
    result_df = logs.bulk_log_apply(spark, catalog(bulk_line=lines))
    assert sorted_tuples(result_df, "access", "file_size", "dois") == [
        ("b", "12", ["1", None])
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_null_object_clears_nested_fields_and_later_update_sets_subset(
    spark, catalog, work_dir
):
    cases = {
        "tissue_source": ["North"],
        "samples": {"protocol": ["Main"]},
        "demographics": {"age": ["40"]},
    }
    lines = updates(
        '{"cases":null}',
        '{"cases":{"demographics":{"sex":[null]}},"file_size":1.2e3,"doc_id":"b"}',
    )
    stored = [{"doc_id": "a", "access": "open", "cases": cases}]
    logs.bulk_log_apply(
        spark, catalog(file_cases=stored, bulk_line=payload(*lines)), work_dir
    )
    document = rows_by_key(Workspace(spark, work_dir).index().read())["a"]
    assert (document["access"], document["file_size"]) == ("open", "1200")
    assert document["cases"] == {
        "tissue_source": None,
        "samples": None,
        "demographics": {"sex": [None], "age": None},
    }


def test_update_after_delete_creates_new_document(spark, catalog):
    lines = payload(
        *updates('{"platform":"lost"}'), DELETE, *updates('{"access":"open"}')
    )
    result_df = logs.bulk_log_apply(
        spark,
        catalog(file_cases=[{"doc_id": "a", "curator_note": "lost"}], bulk_line=lines),
    )
    assert {
        name for name, value in rows_by_key(result_df)["a"].items() if value is not None
    } == {"doc_id", "access"}


def test_splitting_hot_keys_preserves_outcomes(
    spark, messy_dir, monkeypatch, many_partitions
):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 3)
    assert_same_rows(
        logs.bulk_item_results(spark, messy_dir),
        run_sql(messy_dir, logs_sql.ACTION_OUTCOMES),
    )


@pytest.mark.parametrize(
    ("data", "max_bytes"),
    [("messy", 1), ("messy", 400), ("messy", 2_000), ("sf0.01", 100_000)],
)
def test_packing_bounds_chunk_size_and_count_and_preserves_order(
    spark, messy_dir, sample_data, work_dir, many_partitions, data, max_bytes
):
    data_dir = messy_dir if data == "messy" else str(sample_data / data)
    packed_rows = collect_rows(
        logs.bulk_request_packing(spark, data_dir, max_bytes, work_dir)
    )
    packed_rows.sort(key=lambda row: (row["chunk_no"], row["position"]))
    actions = [
        a
        for a in parse_logged_actions(read_rows(data_dir, "bulk_line"))
        if a["index_name"] == "file_cases"
    ]
    assert [
        (row["request_id"], row["line_no"], row["doc_id"], row["n_bytes"])
        for row in packed_rows
    ] == [
        (
            action["request_id"],
            action["line_no"],
            action["doc_id"],
            len(action["text"].encode()),
        )
        for action in actions
    ]
    assert len(set(sorted_tuples(packed_rows, "chunk_no", "position"))) == len(
        packed_rows
    )

    chunks = rows_by_key(
        Workspace(spark, work_dir).table("bulk_chunks").read(), "chunk_no"
    )
    assert set(chunks) == {row["chunk_no"] for row in packed_rows}
    assert len(chunks) <= 1 + 3 * sum(row["n_bytes"] for row in packed_rows) / max_bytes
    for chunk_no, group in groupby(
        zip(packed_rows, actions, strict=True), key=lambda pair: pair[0]["chunk_no"]
    ):
        texts = [action["text"] for _, action in group]
        assert chunks[chunk_no]["payload"] == "".join(texts)
        assert len(texts) == 1 or len("".join(texts).encode()) <= max_bytes
