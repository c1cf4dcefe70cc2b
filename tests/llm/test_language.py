"""Tests for language identification from text, HTML markup and URL host."""

import pytest
from pyspark.sql import functions as F

from shelfwright.llm import queries
from shelfwright.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_confidence,
)
from shelfwright.llm.tables import read_corpus_table
from tests.llm.corpora import documents, make_df
from tests.support.catalogs import read_rows
from tests.support.results import rows_by_key, collect_rows, sorted_tuples

PAGE_SCHEMA = "id string, text string, host string, declared string"

# Two synthetic languages with the same structure but different letters. Both contain the word "mmm".
TEXT_BY_LANGUAGE = {"de": "aba bab abba mmm " * 10, "fr": "xyx yxy xyyx mmm " * 10}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, TEXT_BY_LANGUAGE["de"], "DE-at"),
        (2, TEXT_BY_LANGUAGE["fr"], "fr"),
        (3, "qqq", None),
        (4, "qqq", ""),
        (5, None, "fr"),
    ]
    return LanguageModel.train(documents(spark, rows))


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    pages = docs.selectExpr(
        "doc_id", "lang AS id", "text", "source AS host", "string(NULL) AS declared"
    )
    held_out = pages.where("doc_id % 3 = 0")
    result = collect_rows(
        identify_languages(held_out, LanguageModel.train(docs.where("doc_id % 3 > 0")))
    )
    assert sum(
        row["accepted"] and row["language"] == row["id"] for row in result
    ) >= 0.98 * len(result)


def test_language_id_covers_all_documents_and_pages(spark, corpus_dir):
    result = collect_rows(queries.language_id(spark, corpus_dir))
    pages = {row["page_id"]: row["html"] for row in read_rows(corpus_dir, "pages")}
    assert len(result) == len(pages) + len(read_rows(corpus_dir, "documents"))
    matches_declared = [
        f'lang="{row["language"]}"' in pages[row["page_id"]]
        for row in result
        if row["doc_id"] is None
    ]
    assert sum(matches_declared) >= 0.98 * len(pages)


def test_each_signal_resolves_ambiguous_text(spark, model, many_partitions):
    sites = {
        "big.site.com": ("de", 60),
        "small.site.com": ("fr", 20),
        "www.other.com": ("fr", 30),
    }
    site_pages = [
        (f"{host}/{n}", TEXT_BY_LANGUAGE[lang], host)
        for host, (lang, count) in sites.items()
        for n in range(count)
    ]
    cases = {
        ("corpus", "mmm", None, None): "de",
        ("markup", "mmm", None, "FR-ca"): "fr",
        ("suffix", "mmm", "new.fr", None): "fr",
        ("domain", "mmm", "new.other.com", None): "fr",
        ("host before domain", "mmm", "Small.site.com", None): "fr",
        ("unknown declaration", "mmm", "", "tlh"): "de",
        ("text before all", TEXT_BY_LANGUAGE["de"], "small.site.com", "fr"): "de",
        (
            "foreign script",
            "это совсем другой язык " * 5,
            "small.site.com",
            "fr",
        ): "und",
        ("no letters", "123 ...", "small.site.com", "fr"): "und",
        ("null", None, None, None): "und",
    }
    result = rows_by_key(
        identify_languages(make_df(spark, [*site_pages, *cases], PAGE_SCHEMA), model),
        "id",
    )
    assert {case: result[case[0]]["language"] for case in cases} == cases
    assert all(
        result[case[0]]["accepted"] == (language != "und")
        for case, language in cases.items()
    )
    assert result["markup"]["text_language"] == "de"


def test_confidence_filter_returns_accepted_rows_unchanged(spark, odd_docs, model):
    expected_rows = [
        (None, TEXT_BY_LANGUAGE["de"]),
        (8, TEXT_BY_LANGUAGE["fr"] * 20_000),
        (20, "abba"),
        (20, "abba"),
    ]
    accepted_docs = filter_by_language_confidence(
        odd_docs.union(documents(spark, expected_rows)), model, host=F.col("source")
    )
    assert accepted_docs.columns == odd_docs.columns
    assert sorted_tuples(accepted_docs, "doc_id", "text") == sorted(
        expected_rows, key=repr
    )
