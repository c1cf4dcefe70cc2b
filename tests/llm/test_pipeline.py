"""Integration tests for the corpus pipeline, and for every job on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from shelfwright.cli import discover_commands
from shelfwright.llm import queries
from shelfwright.storage.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, write_corpus
from tests.support.results import collect_rows

CLEAN_ROWS = [
    (100 + n, random_text(300, n), "en", f"source {n % 3}") for n in range(60)
]
BENCHMARK_ITEM = random_text(20, "item")


def test_each_stage_drops_only_expected_rows(spark, tmp_path, many_partitions):
    bad_rows = [
        (1, "12345 !!!", "en", "source 0"),
        (2, "совсем другой язык " * 20, None, "source 0"),
        (3, CLEAN_ROWS[0][1].upper(), "en", "source 1"),
        (204, CLEAN_ROWS[1][1].replace(" ", "\n"), "en", None),
        (
            205,
            f"{random_text(200, 'before')} {BENCHMARK_ITEM}, {random_text(200, 'after')}",
            "en",
            "source 2",
        ),
    ]
    data_dir = write_corpus(
        tmp_path, documents=CLEAN_ROWS + bad_rows, benchmark=[(0, BENCHMARK_ITEM)]
    )
    docs = documents(spark, CLEAN_ROWS + bad_rows).drop("_metadata")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            {row["doc_id"] for row in collect_rows(docs)}
            - {row["doc_id"] for row in collect_rows(output_df)}
        )
        docs = output_df
    assert dropped_ids == [{1, 2}, {3}, {204}, {205}]
    mixed_df = corpus_pipeline.source_mix(spark, docs, data_dir)
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "source 0": 10,
        "source 1": 20,
        "source 2": 30,
    }


def test_pipeline_handles_edge_cases_and_cleans_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "shelfwright.storage.scratch.shared_folder", lambda spark: str(scratch_dir)
    )
    data_dir = write_corpus(
        tmp_path, documents=CLEAN_ROWS + EDGE_CASE_ROWS, benchmark=[(None, None)]
    )
    mixed_rows = [
        (row["doc_id"], row["text"], row["copy"])
        for row in collect_rows(corpus_pipeline.run(spark, data_dir))
    ]
    assert len(set(mixed_rows)) == len(mixed_rows) > len(CLEAN_ROWS)
    assert len(list(scratch_dir.iterdir())) == 1


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    jobs = discover_commands(queries) | {"pipeline": corpus_pipeline.run}
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                jobs,
                pool.map(lambda job: collect_rows(job(spark, data_dir)), jobs.values()),
                strict=True,
            )
        )
    assert results == dict.fromkeys(jobs, [])
