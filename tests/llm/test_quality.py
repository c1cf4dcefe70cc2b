"""Tests for quality classification based on text statistics and group priors."""

import math
import random

import pytest

from shelfwright.llm import queries
from shelfwright.llm.quality import (
    QualityModel,
    classify_quality,
    apply_group_priors,
    estimate_prior_strength,
)
from shelfwright.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_df, random_text
from tests.support.catalogs import read_rows
from tests.support.results import rows_by_key, collect_rows

PAGE_SELECT_EXPRS = ("doc_id AS id", "text", "source AS host", "lang AS path")


def test_predicts_held_out_labels(spark, corpus_dir):
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = QualityModel.train(docs, labels.where("doc_id % 3 > 0"), max_labelled=250)
    result = rows_by_key(
        classify_quality(docs.selectExpr(*PAGE_SELECT_EXPRS), model, max_toxicity=1.0),
        "id",
    )
    for quality, min_recall in ((1, 0.97), (0, 0.8)):
        held_out = collect_rows(labels.where(f"doc_id % 3 = 0 AND quality = {quality}"))
        assert (
            sum(result[row["doc_id"]]["accepted"] == quality for row in held_out)
            >= min_recall * len(held_out)
            > 0
        )


def test_quality_job_classifies_all_documents_and_pages(spark, corpus_dir):
    result = collect_rows(queries.quality_classifier(spark, corpus_dir))
    for table, key in (("documents", "doc_id"), ("pages", "page_id")):
        predictions = [row["quality"] >= 0.5 for row in result if row[key] is not None]
        assert len(predictions) == len(read_rows(corpus_dir, table))
        assert 0.75 < sum(predictions) / len(predictions) < 0.95
    assert all(
        row["accepted"] == (row["quality"] >= 0.5 and row["toxicity"] <= 0.5)
        for row in result
    )
    accepted_ids = {row["doc_id"] for row in result if row["accepted"]}
    labels = read_rows(corpus_dir, "labels")
    is_correct = [
        (row["doc_id"] in accepted_ids) == (row["quality"] == 1 and row["toxic"] == 0)
        for row in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_rejects_toxic_and_accepts_clean_held_out_documents(spark, sample_data):
    docs, labels = (
        read_corpus_table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = QualityModel.train(docs, labels.where("doc_id % 3 > 0"))
    result = rows_by_key(
        classify_quality(docs.selectExpr(*PAGE_SELECT_EXPRS), model), "id"
    )
    held_out = collect_rows(labels.where("doc_id % 3 = 0 AND quality = 1"))
    toxic, clean = (
        [result[row["doc_id"]]["accepted"] for row in held_out if row["toxic"] == label]
        for label in (1, 0)
    )
    assert sum(toxic) < 0.15 * len(toxic)
    assert sum(clean) > 0.99 * len(clean)


def test_duplicated_toxic_text_does_not_turn_neutral_words_into_toxicity_cues(
    spark, many_partitions
):
    # "Zorblat" and "snarfle" are insults made up for the test.
    rows = [
        (n, random_text(40, n) + (" Zorblat, snarfle!" if n < 20 else ""))
        for n in range(100)
    ]
    rows += [(n, rows[0][1]) for n in range(-50, 0)]
    labels = make_df(
        spark, [(n, None, int(n < 20)) for n, _ in rows], SCHEMAS["labels"]
    )
    model = QualityModel.train(documents(spark, rows), labels)
    assert {word for word in model.cues.counts if len(word) > 3} == {
        b"zorblat",
        b"snarfle",
    }
    new_docs = documents(
        spark,
        [
            (1, random_text(40, 0)),
            (2, f"SNARFLE {random_text(40, 'new')} (zorblat)"),
            (3, None),
        ],
    )
    assert [
        row["doc_id"]
        for row in collect_rows(model.log_odds(new_docs, "doc_id"))
        if row["toxic_log_odds"] > 0
    ] == [2]


def test_group_priors_decide_borderline_scores_and_shrink_sparse_hosts_to_corpus_mean(
    spark, many_partitions
):
    folders = [
        ("good", 1, 4.0, 40),
        ("good", 2, -4.0, 10),
        ("bad", 3, -4.0, 30),
        ("sparse", 4, -4.0, 1),
    ]
    rows = [
        (f"{folder}-{n}", host, folder, log_odds)
        for host, folder, log_odds, count in folders
        for n in range(count)
    ]
    cases = {
        "good": ("good", 1),
        "bad folder": ("good", 2),
        "bad": ("bad", 3),
        "sparse": ("sparse", None),
    }
    cases |= {"alone": ("new", 5), "no host": (None, None)}
    rows += [(name, *group_key, 0.0) for name, group_key in cases.items()]
    scored_df = make_df(
        spark, rows, "id string, host string, folder long, log_odds double"
    )
    result = rows_by_key(apply_group_priors(scored_df, base_log_odds=0.0), "id")
    quality = {name: result[name]["quality"] for name in cases}
    corpus_mean = sum(row["text_quality"] for row in result.values()) / len(result)
    assert quality["alone"] == pytest.approx(corpus_mean) == quality["no host"]
    assert quality["bad"] < quality["sparse"] < corpus_mean < quality["good"]
    assert quality["bad folder"] < 0.5 < result["bad folder"]["host_prior"]


def test_recovers_known_prior_strength(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 60) for _ in range(3000)]
    positive_counts = [
        rng.binomialvariate(size, rng.betavariate(6, 2)) for size in sizes
    ]
    groups = [
        (size, count, count, sum(sizes), sum(positive_counts))
        for size, count in zip(sizes, positive_counts, strict=True)
    ]
    schema = "n long, sum double, squares double, parent_n long, parent_sum double"
    assert estimate_prior_strength(make_df(spark, groups, schema)) == pytest.approx(
        6 + 2, rel=0.15
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(8, 1), (8, 1), (4, 1)],
        [
            (1, 0, 1),
            (2, None, 0),
            (None, 1, 1),
            (8, 1, 1),
            (8, 0, 0),
            (77, 1),
            (4, None, 1),
            (5, None, 1),
            (-9, 1, 0),
        ],
    ],
)
def test_scores_edge_case_rows_with_empty_single_class_or_invalid_labels(
    spark, odd_docs, labels
):
    model = QualityModel.train(odd_docs, make_df(spark, labels, SCHEMAS["labels"]))
    result = collect_rows(
        classify_quality(
            odd_docs.selectExpr(*PAGE_SELECT_EXPRS, "key AS log_odds", "key AS folder"),
            model,
        )
    )
    assert len(result) == len(EDGE_CASE_ROWS)
    assert all(
        math.isfinite(row["quality"]) and 0 <= row["quality"] <= 1 for row in result
    )
    assert labels or all(row["quality"] == pytest.approx(0.5) for row in result)
    assert all(
        0 <= row["toxicity"] <= (1 if model.cues.counts else 0.001) for row in result
    )
