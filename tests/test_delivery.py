"""Tests for pushing to a search cluster. The transport is stubbed with a function, so no server is started."""

import io
import json
import time
import urllib.error
import urllib.request
import uuid

import pytest

from shelfwright.errors import CatalogError, BulkPushError
from shelfwright.plans import delivery
from shelfwright.plans.exports import change_set_export
from shelfwright.sinks.bulk_client import Action, BulkClient, HttpTransport
from shelfwright.storage.workspace import Workspace
from tests.support.brute_force import (
    InMemoryIndex,
    parse_logged_actions,
    parse_payload_actions,
)
from tests.support.catalogs import timestamp_at, make_published_tables, make_release_row
from tests.support.results import assert_same_rows, collect_rows, sorted_tuples


def make_bulk_response(*statuses):
    items = [
        {
            "update": {"status": status}
            | ({"error": "no"} if status in (400, 429) else {})
        }
        for status in statuses
    ]
    return 200, json.dumps({"items": items}).encode()


def send(doc_ids, *responses, **options):
    """Send one action per document ID to a stub with canned responses; return the requests and outcomes."""
    requests, response_iter = [], iter(responses)

    def transport(payload):
        requests.append(payload.decode())
        if isinstance(response := next(response_iter), Exception):
            raise response
        return response

    client = BulkClient(transport, first_pause_seconds=0, **options)
    outcomes = sum(
        client.send(
            Action("index", doc_id, "update", doc_id.encode()) for doc_id in doc_ids
        ),
        [],
    )
    return requests, {
        outcome.doc_id: (outcome.status, outcome.attempts, outcome.error)
        for outcome in outcomes
    }


def test_requests_stay_within_size_limit():
    requests, _ = send(
        "abcde",
        make_bulk_response(200, 200),
        make_bulk_response(200, 200),
        make_bulk_response(200),
        max_bytes=2,
    )
    assert requests == ["ab", "cd", "e"]


def test_only_throttled_actions_are_retried():
    requests, outcomes = send(
        "abcd", make_bulk_response(201, 429, 400, 404), make_bulk_response(200)
    )
    assert requests == ["abcd", "b"]
    assert outcomes == {
        "a": (201, 1, None),
        "b": (200, 2, None),
        "c": (400, 1, '"no"'),
        "d": (404, 1, None),
    }


def test_throttled_action_is_reported_after_max_attempts():
    assert send("a", (503, b""), make_bulk_response(429), max_attempts=2)[1] == {
        "a": (429, 2, '"no"')
    }


def test_oversized_request_is_split_in_half():
    requests, outcomes = send("ab", (413, b""), make_bulk_response(200), (413, b""))
    assert requests == ["ab", "a", "b"]
    assert outcomes == {"a": (200, 1, None), "b": (413, 1, "HTTP 413")}


def test_connection_error_is_retried_and_raised_after_max_attempts():
    assert send("a", ConnectionResetError(), make_bulk_response(200))[1] == {
        "a": (200, 2, None)
    }
    with pytest.raises(ConnectionResetError):
        send("a", ConnectionResetError(), ConnectionResetError(), max_attempts=2)


def test_http_transport_posts_to_bulk_endpoint(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(
            (
                request.method,
                request.full_url,
                request.data,
                request.get_header("Content-type"),
            )
        )
        raise urllib.error.HTTPError(
            request.full_url, 429, "busy", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert HttpTransport("https://search.example/")(b"lines") == (429, b"later")
    assert requests == [
        ("POST", "https://search.example/_bulk", b"lines", "application/x-ndjson")
    ]


def make_recording_client(recording_dir, refused_id=None, **options):
    """Return a client whose transport throttles each payload once, then writes it to `recording_dir` on retry."""
    throttled = set()

    def transport(payload):
        if payload not in throttled:
            throttled.add(payload)
            return 429, b"busy"
        (recording_dir / f"{time.time_ns()}-{uuid.uuid4()}.payload").write_bytes(
            payload
        )
        actions = [
            line for line in map(json.loads, payload.splitlines()) if "doc" not in line
        ]
        items = [
            {
                op_type: (
                    {"status": 400, "error": "no"}
                    if metadata["_id"] == refused_id
                    else {"status": 200}
                )
            }
            for action in actions
            for op_type, metadata in action.items()
        ]
        return 200, json.dumps({"items": items}).encode()

    return BulkClient(transport, max_bytes=2_000, first_pause_seconds=0, **options)


def read_received_actions(recording_dir):
    paths = sorted(recording_dir.glob("*.payload"))
    return [
        action
        for path in paths
        for action in parse_payload_actions(path.read_bytes().decode())
    ]


def test_log_push_matches_sequential_replay(spark, messy, messy_dir, tmp_path):
    outcomes_df = delivery.search_cluster_push(
        spark, messy_dir, make_recording_client(tmp_path)
    )
    assert set(sorted_tuples(outcomes_df, "status", "attempts", "failed")) == {
        (200, 2, False)
    }
    assert len(read_received_actions(tmp_path)) == len(collect_rows(outcomes_df))
    assert_same_rows(
        InMemoryIndex(messy["file_cases"])
        .apply(read_received_actions(tmp_path))
        .rows(),
        InMemoryIndex(messy["file_cases"])
        .apply(parse_logged_actions(messy["bulk_line"]))
        .rows(),
    )


def test_cluster_sync_matches_full_sync(spark, messy, messy_dir, tmp_path):
    delivery.search_cluster_sync(spark, messy_dir, make_recording_client(tmp_path))
    cluster = InMemoryIndex(messy["file_cases"]).apply(read_received_actions(tmp_path))
    assert_same_rows(
        cluster.rows(), InMemoryIndex(messy["file_cases"]).run(messy).rows()
    )


def test_exported_change_set_push_matches_full_sync(
    spark, messy, messy_dir, tmp_path, work_dir
):
    change_set_export(spark, messy_dir, work_dir=work_dir)
    payload_dir = Workspace(spark, work_dir).export("change_set").content()
    delivery.change_set_push(
        spark, payload_dir, make_recording_client(tmp_path), index_name="spare"
    )
    cluster = InMemoryIndex(messy["file_cases"]).apply(
        read_received_actions(tmp_path), "spare"
    )
    assert_same_rows(
        cluster.rows(), InMemoryIndex(messy["file_cases"]).run(messy).rows()
    )


def make_bulk_line_rows(*texts):
    return [
        (1, line_no, timestamp_at(0), line)
        for line_no, line in enumerate("".join(texts).splitlines())
    ]


def delete(index, doc_id):
    return json.dumps({"delete": {"_index": index, "_id": doc_id}}) + "\n"


def update(index, doc_id, fields):
    return (
        json.dumps({"update": {"_index": index, "_id": doc_id}})
        + f'\n{{"doc":{fields},"doc_as_upsert":true}}\n'
    )


def test_actions_for_all_indexes_are_sent_verbatim_unless_superseded(
    spark, catalog, tmp_path
):
    superseded = [
        update("other", "a", '{"before":1}'),
        update("file_cases", "a", '{"file_size":11,"new_field":"w"}'),
    ]
    effective = [
        update("file_cases", "a", '{"file_size":12,"new_field":"x"}'),
        delete("other", "a"),
        update("other", "a", '{"nested":{"exact":1.10}}'),
        update("other", "a", '{"nested":{"flag":true}}'),
    ]
    data_dir = catalog(bulk_line=make_bulk_line_rows(*superseded, *effective))
    delivery.search_cluster_push(
        spark, data_dir, make_recording_client(tmp_path, connections=1)
    )
    assert [action["text"] for action in read_received_actions(tmp_path)] == effective


def test_rejected_delete_skips_dependent_update_and_fails_job(
    spark, catalog, tmp_path, work_dir
):
    sent_actions = [delete("i", "b"), update("i", "a", "{}")]
    data_dir = catalog(
        bulk_line=make_bulk_line_rows(*sent_actions, update("i", "b", "{}"))
    )
    with pytest.raises(BulkPushError, match="2 actions"):
        delivery.search_cluster_push(
            spark, data_dir, make_recording_client(tmp_path, refused_id="b"), work_dir
        )
    failures_df = Workspace(spark, work_dir).table("failed_actions").read()
    assert sorted_tuples(failures_df, "doc_id", "action", "status") == [
        ("b", "delete", 400),
        ("b", "update", 424),
    ]
    assert (
        sorted(action["text"] for action in read_received_actions(tmp_path))
        == sent_actions
    )


def test_rerun_resends_only_failed_waves(spark, catalog, tmp_path_factory, work_dir):
    data_dir = catalog(**make_published_tables(*"abcdefghijkl"))
    first_run_dir = tmp_path_factory.mktemp("first")
    rerun_dir = tmp_path_factory.mktemp("second")
    small_wave_options = {"connections": 2, "bytes_per_task": 1_200}
    with pytest.raises(BulkPushError):
        delivery.search_cluster_sync(
            spark,
            data_dir,
            make_recording_client(first_run_dir, "b", **small_wave_options),
            work_dir=work_dir,
        )
    failures_df = Workspace(spark, work_dir).table("failed_actions").read()
    assert sorted_tuples(failures_df, "doc_id", "action", "status") == [
        ("b", "update", 400)
    ]

    outcomes_df = delivery.search_cluster_sync(
        spark,
        data_dir,
        make_recording_client(rerun_dir, **small_wave_options),
        work_dir=work_dir,
    )
    assert sorted_tuples(outcomes_df, "doc_id", "failed") == [
        (doc_id, False) for doc_id in "abcdefghijkl"
    ]
    wave_by_id = dict(sorted_tuples(outcomes_df, "doc_id", "wave"))
    resent_ids = {action["doc_id"] for action in read_received_actions(rerun_dir)}
    assert (
        resent_ids
        == {doc_id for doc_id, wave in wave_by_id.items() if wave == wave_by_id["b"]}
        != set(wave_by_id)
    )


def test_sync_without_release_versions_sends_nothing(spark, catalog, tmp_path):
    data_dir = catalog(
        **make_published_tables("a") | {"ar_file_info": [make_release_row(1, None)]}
    )
    with pytest.raises(CatalogError):
        delivery.search_cluster_sync(spark, data_dir, make_recording_client(tmp_path))
    assert not read_received_actions(tmp_path)


def test_empty_log_sends_no_requests(spark, catalog, tmp_path):
    assert (
        collect_rows(
            delivery.search_cluster_push(
                spark, catalog(), make_recording_client(tmp_path)
            )
        )
        == []
    )
    assert not read_received_actions(tmp_path)
