"""Tests for detecting and removing documents that contain benchmark items."""

import random

from shelfwright.llm import queries, queries_sql
from shelfwright.llm.decontamination import (
    find_contained_items,
    build_contamination_report,
    drop_contaminated,
)
from shelfwright.llm.tables import SCHEMAS
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    make_df,
    random_words,
    write_corpus,
)
from tests.support.results import assert_same_rows, collect_rows, sorted_tuples

EDGE_CASE_ITEMS = [
    (1, None),
    (2, " !"),
    (4, "one"),
    (3, "ONE."),
    (None, "The same row twice; id and all"),
    (5, " ".join(LONG_TEXT.split()[-12:])),
    (5, " ".join(LONG_TEXT.split()[-12:])),
]


def shingles(tokens):
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def test_decontamination_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(corpus_dir, queries_sql.CONTAMINATED_DOCUMENTS)
    assert_same_rows(queries.benchmark_decontamination(spark, corpus_dir), expected)
    assert any(row["contaminated"] for row in expected)


def test_finds_items_of_any_size_only_at_or_above_containment_threshold(
    spark, many_partitions
):
    rng = random.Random(1)
    items = {
        size: random_words(size, size) for size in (5, 9, 14, 20, 21, 36, 37, 104, 400)
    }
    texts = []
    for item in items.values():
        threshold_length = 4 + -(-(len(item) - 4) * 4 // 5)
        edited = [
            [word if rng.random() > 0.04 else "other" for word in item]
            for _ in range(6)
        ]
        for passage in [
            item[:threshold_length],
            item[-threshold_length:],
            item[: threshold_length - 1],
            *edited,
        ]:
            texts.append(
                random_words(rng.choice([0, 30, 2000]), f"around {len(texts)}")
                + passage
            )
    containment_scores = {
        (doc_id, item_id): len(shingles(item) & shingles(text)) / len(shingles(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in items.items()
    }
    actual = find_contained_items(
        documents(
            spark,
            [(doc_id, " ".join(text).upper()) for doc_id, text in enumerate(texts)],
        ),
        make_df(
            spark,
            [(item_id, ", ".join(item)) for item_id, item in items.items()],
            SCHEMAS["benchmark"],
        ),
    )
    actual = {
        (row["key"]["doc_id"], row["item_id"]): row["containment"]
        for row in collect_rows(actual)
    }
    assert actual == {
        pair: score for pair, score in containment_scores.items() if score >= 0.8
    }
    assert 0.8 in actual.values()


def test_finds_items_shorter_than_a_shingle_in_longer_documents(
    spark, tmp_path, many_partitions
):
    items = {
        size: [f"item{size}word{position}" for position in range(size)]
        for size in range(1, 7)
    }
    prefix = random_words(20, "before")
    suffix = random_words(20, "after")
    texts = [sum(items.values(), [])]
    for item in items.values():
        texts += [
            item,
            [*item, "more"],
            item + suffix,
            prefix + item,
            prefix + item + suffix + item,
        ]
        texts += [
            item[:-1],
            prefix + item[::-1],
            prefix + item[:-1] + suffix + item[-1:],
        ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, " ".join(text).upper()) for doc_id, text in enumerate(texts)
        ],
        benchmark=[(item_id, ", ".join(item)) for item_id, item in items.items()],
    )
    item_ids_per_doc = [
        [
            size
            for size, item in items.items()
            if any(text[start : start + size] == item for start in range(len(text)))
        ]
        for text in texts
    ]
    report = queries.benchmark_decontamination(spark, data_dir)
    actual = {
        row["doc_id"]: (row["n_items"], row["item_id"], row["containment"])
        for row in collect_rows(report)
    }
    assert actual == {
        doc_id: (len(ids), ids[0], 1.0) if ids else (0, None, 0.0)
        for doc_id, ids in enumerate(item_ids_per_doc)
    }
    assert_same_rows(
        report, run_corpus_sql(data_dir, queries_sql.CONTAMINATED_DOCUMENTS)
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    items = make_df(spark, EDGE_CASE_ITEMS, SCHEMAS["benchmark"])
    report = collect_rows(build_contamination_report(odd_docs, items))
    flagged = [row for row in report if row["contaminated"]]
    assert len(report) == len(EDGE_CASE_ROWS)
    assert sorted_tuples(flagged, "doc_id", "n_items", "item_id") == sorted(
        [(4, 2, 3), (5, 2, 3), (None, 2, 3), (8, 1, None), (8, 1, None), (-9, 1, 5)],
        key=repr,
    )
    clean_docs = drop_contaminated(odd_docs, items)
    assert clean_docs.columns == odd_docs.columns
    assert sorted_tuples(clean_docs, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (6,),
        (7,),
        (8,),
        (None,),
    ]


def test_empty_benchmark_keeps_all_documents(spark, odd_docs):
    assert drop_contaminated(
        odd_docs, make_df(spark, [], SCHEMAS["benchmark"])
    ).count() == len(EDGE_CASE_ROWS)
