"""Naive in-memory reference implementations of the jobs, processing one run or one action at a time."""

import copy
import json
import math
from decimal import Decimal

from shelfwright.functions.nested import leaf_types
from shelfwright.schemas import (
    CASE_LISTS,
    FILE_FIELDS,
    METADATA_FIELDS,
    STORED_DOCUMENT_SCHEMA,
)


class InMemoryIndex:
    """A search index backed by a dict of nested documents, with bulk API upsert and delete semantics."""

    def __init__(self, documents=()):
        self.documents = {
            document["doc_id"]: copy.deepcopy(document) for document in documents
        }

    def update(self, doc_id, fields):
        self.documents[doc_id] = _deep_merge(self.documents.get(doc_id), fields)

    def delete(self, doc_id):
        self.documents.pop(doc_id, None)

    def apply(self, actions, index_name="file_cases"):
        for action in actions:
            if action["index_name"] == index_name:
                is_delete = action["doc"] is None
                (
                    self.delete(action["doc_id"])
                    if is_delete
                    else self.update(action["doc_id"], action["doc"])
                )
        return self

    def run(self, tables, public_id=None, version=None):
        """Simulate a single indexer run."""
        for doc_id in {row["dl_file_id"] for row in tables["data_file"]} - {None}:
            if public_id in (None, doc_id):
                if document := _build_document(
                    tables, doc_id, None if public_id else version
                ):
                    self.update(doc_id, document | {"written_by": version})
                if _is_due_for_deletion(tables, doc_id, version):
                    self.delete(doc_id)
        return self

    def rows(self, schema=STORED_DOCUMENT_SCHEMA):
        """Flatten the documents to one column per leaf field, casting ``file_size`` to its schema type."""
        size_type = (
            str if schema["file_size"].dataType.simpleString() == "string" else int
        )
        rows = []
        for doc_id, document in self.documents.items():
            row = {
                path.replace(".", "_"): _get_nested_value(document, path)
                for path in leaf_types(schema)
            }
            size = row["file_size"]
            rows.append(
                row
                | {
                    "doc_id": doc_id,
                    "file_size": None if size is None else size_type(size),
                }
            )
        return rows


def parse_logged_actions(lines):
    """Parse the complete actions from ``bulk_line`` rows and return them in execution order."""
    lines_by_position = {(line["request_id"], line["line_no"]): line for line in lines}
    actions = []
    for (request_id, line_no), line in lines_by_position.items():
        next_text = lines_by_position.get((request_id, line_no + 1), {}).get(
            "line_text"
        )
        match _try_parse_json(line["line_text"]), _try_parse_json(next_text):
            case {
                "delete": {"_index": str(index), "_id": str(doc_id)},
                **others,
            }, _ if not others:
                doc, texts = None, [line["line_text"]]
            case {"update": {"_index": str(index), "_id": str(doc_id)}, **others}, {
                "doc": dict(doc)
            } if not others:
                texts = [line["line_text"], next_text]
            case _:
                continue
        actions.append(
            line
            | {
                "index_name": index,
                "doc_id": doc_id,
                "doc": doc,
                "text": "\n".join([*texts, ""]),
            }
        )
    return sorted(
        actions,
        key=lambda action: (action["sent_at"], action["request_id"], action["line_no"]),
    )


def parse_payload_actions(payload):
    """Parse a bulk payload into actions, asserting that every line belongs to an action."""
    texts = payload.split("\n")
    lines = [
        {"request_id": 0, "line_no": n, "sent_at": 0, "line_text": text}
        for n, text in enumerate(texts)
    ]
    actions = parse_logged_actions(lines)
    assert "".join(action["text"] for action in actions) == payload
    return actions


def find_connected_components(nodes, groups):
    """Map each node to its connected component, treating nodes in the same group as connected."""
    components = {node: {node} for node in nodes}
    for group in groups:
        merged = set().union(*(components[node] for node in group))
        components |= dict.fromkeys(merged, merged)
    return components


def _try_parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def _deep_merge(existing, updates):
    if not isinstance(updates, dict):
        return updates
    existing = existing or {}
    return existing | {
        name: _deep_merge(existing.get(name), value) for name, value in updates.items()
    }


def _get_nested_value(document, path):
    for name in path.split("."):
        document = (document or {}).get(name)
    return document


def _find_matching_rows(tables, table_name, column, value):
    return [
        row for row in tables[table_name] if value is not None and row[column] == value
    ]


def _build_document(tables, doc_id, version):
    rows = [
        file
        | participant
        | metadata_type
        | release
        | {"doi_id": doi_link["doi_id"], "doi": doi_row["doi"]}
        for file in _find_matching_rows(tables, "data_file", "dl_file_id", doc_id)
        for release in _find_matching_rows(
            tables, "ar_file_info", "file_id", file["file_id"]
        )
        if release["release_sunset_version"] is None
        and version in (None, release["release_version"])
        for metadata_type in _find_matching_rows(
            tables, "metadata_type", "metadata_type_id", release["metadata_type_id"]
        )
        for link in _find_matching_rows(
            tables, "file_participant", "file_id", file["file_id"]
        )
        for participant in _find_matching_rows(
            tables, "participant", "participant_id", link["participant_id"]
        )
        for doi_link in _find_matching_rows(
            tables, "doi_files", "file_id", file["file_id"]
        )
        or [{"doi_id": None}]
        for doi_row in _find_matching_rows(tables, "doi", "doi_id", doi_link["doi_id"])
        or [{"doi": None}]
    ]
    if not rows:
        return None
    sort_columns = (
        "file_id",
        "participant_id",
        "doi_id",
        "release_version",
        "metadata_type_id",
    )
    rows.sort(key=lambda row: [_nulls_first(row[name]) for name in sort_columns])
    document = {name: rows[0][name] for name in (*METADATA_FIELDS, *FILE_FIELDS)}
    for path, column in CASE_LISTS.items():
        nested = [row[column] for row in rows]
        for name in reversed(path.split(".")):
            nested = {name: nested}
        document = _deep_merge(document, nested)
    return document | {
        "file_id": doc_id,
        "dois": sorted({row["doi"] for row in rows}, key=_nulls_first),
    }


def _is_due_for_deletion(tables, doc_id, version):
    if version is None:
        version = max(
            {row["release_version"] for row in tables["ar_file_info"]} - {None}
        )
    files = _find_matching_rows(tables, "data_file", "dl_file_id", doc_id)
    releases = _find_matching_rows(
        tables, "ar_file_info", "file_id", files[0]["file_id"]
    )
    sunset_version = math.floor(version + Decimal("0.5"))
    return len(files) == 1 and any(
        row["release_sunset_version"] == sunset_version for row in releases
    )


def _nulls_first(value):
    return value is not None, value
