"""Tests for source mixing: per-source target sizes and sampling."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from shelfwright.llm import queries, queries_sql
from shelfwright.llm.mixing import SourceMixer, assign_cyclic_weights
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    make_df,
    random_text,
)
from tests.support.results import assert_same_rows, collect_rows


def reference_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, cycle([1, 2, 3]))), {}
    while True:
        scale = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 3 * source_sizes[name]
            for name, weight in weights.items()
            if weight * scale > 3 * source_sizes[name]
        }
        if not capped:
            return targets | {name: weight * scale for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    targets = reference_targets(
        {source: sum(row["size"] for row in rows) for source, rows in by_source.items()}
    )
    for source, rows in by_source.items():
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )
        for row in rows:
            assert row["taken"] <= 3 * row["size"]
            assert (
                abs(row["copies"] - targets[source] / row["source_size"]) < 1
                if row["size"]
                else not row["copies"]
            )


def test_source_mix_job_meets_target_sizes(spark, corpus_dir):
    plan = queries.source_mix(spark, corpus_dir)
    assert_same_rows(
        plan.select("doc_id", "size", "source_size"),
        run_corpus_sql(corpus_dir, queries_sql.SOURCE_SIZES),
    )
    assert_meets_targets(collect_rows(plan))


def test_mix_with_edge_cases_and_capped_sources_is_independent_of_partitioning(
    spark, many_partitions
):
    counts = {"big": 900, "Mid": 300, "\uff5e": 160, "😀": 120, None: 400}
    rows = [
        (1000 + n, random_text(20 + n % 150, f"{name}{n}"), "en", name)
        for name in counts
        for n in range(counts[name])
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS, (99, None, None, "wordless")])
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = collect_rows(SourceMixer().plan(docs, weights))
    assert_meets_targets(plan)
    assert {row["copies"] for row in plan} == {0, 1, 2, 3}

    mixed_df = SourceMixer().mix(docs.repartition(7), weights)
    assert mixed_df.columns == docs.columns
    expected_copies = Counter(
        (row["doc_id"], row["source"], copy + 1)
        for row in plan
        for copy in range(row["copies"])
    )
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "source", "copy").collect()))
        == expected_copies
    )


def test_sample_has_fixed_size_and_follows_inclusion_probabilities(spark):
    docs = spark.range(20_010).selectExpr(
        "id AS doc_id", "'text' AS text", "if(id < 20000, 'a', 'other') AS source"
    )
    mixer = SourceMixer(
        share=30_000 / 20_010, size=F.lit(1), preference=F.col("doc_id") % 2
    )
    plan = collect_rows(
        mixer.plan(
            docs,
            make_df(
                spark, [("a", 1.0), ("absent", 5.0)], "source string, weight double"
            ),
        )
    )
    assert Counter(row["copies"] for row in plan) == {0: 10, 1: 10_000, 2: 10_000}
    preferred_extra_copies = [
        row["copies"] - 1 for row in plan if row["source"] == "a" and row["doc_id"] % 2
    ]
    assert sum(preferred_extra_copies) / len(preferred_extra_copies) == pytest.approx(
        0.625, abs=0.015
    )
