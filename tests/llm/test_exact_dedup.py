"""Tests for exact deduplication within and across runs."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfwright.llm import exact_dedup, queries, queries_sql
from shelfwright.llm.exact_dedup import deduplicate_files, drop_exact_duplicates
from shelfwright.llm.tables import SCHEMAS
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_arrow_table,
    run_corpus_sql,
    write_corpus,
)
from tests.support.results import assert_same_rows, collect_rows, sorted_tuples
from tests.support.stops import SimulatedCrash

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_exact_dedup_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.exact_dedup(spark, corpus_dir),
        run_corpus_sql(corpus_dir, queries_sql.EXACT_DUPLICATES),
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_decisions_are_plain_parquet_partitioned_by_batch(spark, tmp_path, work_dir):
    for rows in ([(1, "red")], [(2, "RED")]):
        queries.exact_dedup(
            spark, write_corpus(tmp_path / "data", documents=rows), work_dir
        )
    assert sorted_tuples(
        spark.read.parquet(f"{work_dir}/exact_dedup/decisions"), "batch_id", "doc_id"
    ) == [(0, 1), (1, 2)]


def test_rejects_decisions_in_stored_table_format(spark, tmp_path, work_dir):
    Path(work_dir, "exact_dedup/decisions/versions").mkdir(parents=True)
    with pytest.raises(ValueError, match="new state folder"):
        queries.exact_dedup(spark, write_corpus(tmp_path / "data"), work_dir)


@pytest.mark.parametrize(
    "finished", [False, True], ids=["during the write", "after the write"]
)
def test_state_persists_across_runs_and_crashes(spark, tmp_path, work_dir, finished):
    original_write_once = exact_dedup._write_once

    def write_then_crash(df, partition):
        original_write_once(df, partition)
        if not finished:
            next(Path(str(partition)).glob("*/_SUCCESS")).unlink()
        raise SimulatedCrash("stopped on purpose")

    data_dir = write_corpus(
        tmp_path / "with space",
        documents=[(5, "Red"), (2, "red"), (9, "blue"), (4, "grey")],
    )
    queries.exact_dedup(spark, data_dir, work_dir)
    write_corpus(data_dir, documents=[(7, "RED"), (1, "Blue"), (3, "green")])
    with patch.object(exact_dedup, "_write_once", write_then_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        queries.exact_dedup(spark, data_dir, work_dir)
    assert sorted_tuples(
        queries.exact_dedup(spark, data_dir, work_dir), *DECISION_COLUMNS
    ) == [
        (1, 9, 2, False),
        (2, 7, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (7, 7, 3, True),
        (9, 9, 2, True),
    ]
    assert any(Path(work_dir).rglob("*.changelog"))


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    write_corpus(tmp_path, documents=[(1, "aa"), (2, "bb"), (6, "c")])
    write_corpus(tmp_path, documents=[(3, "BB"), (4, "AA"), (5, "dd")])
    report = deduplicate_files(
        spark,
        f"{tmp_path}/documents.parquet",
        files_per_batch=1,
        digest=lambda text: F.length(text).cast("string"),
    )
    assert sorted_tuples(report, *DECISION_COLUMNS) == [
        (1, 4, 2, False),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]


def test_fails_when_source_text_of_digest_match_is_missing(spark, tmp_path, work_dir):
    data_dir = write_corpus(tmp_path / "data", documents=[(1, "red")])
    queries.exact_dedup(spark, data_dir, work_dir)
    pq.write_table(
        make_arrow_table([], SCHEMAS["documents"]),
        f"{data_dir}/documents.parquet/part-0.parquet",
    )
    write_corpus(data_dir, documents=[(2, "red")])
    with pytest.raises(StreamingQueryException, match="no longer in its file"):
        queries.exact_dedup(spark, data_dir, work_dir)


def test_deduplicates_edge_case_rows(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    deduplicated = collect_rows(deduplicated)
    assert sorted_tuples(deduplicated, "doc_id") == [
        (-9,),
        (2,),
        (3,),
        (5,),
        (6,),
        (7,),
        (8,),
        (8,),
        (None,),
    ]
    assert set(sorted_tuples(deduplicated, *CONFLICTING_COLUMN_NAMES)) == {
        CONFLICTING_COLUMN_NAMES
    }
