"""Tests for the join, byte n-gram and HTML/URL helpers shared by the operators."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwright.llm import batches, rows, web
from tests.llm.corpora import make_df
from tests.support.results import sorted_tuples


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10, False)])
def test_lookup_join_broadcasts_only_small_tables(
    spark, many_partitions, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(rows, "BROADCAST_BYTES", limit)
    joined = rows.lookup_join(spark.range(100), spark.range(0, 100, 10), "id")
    joined.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert joined.count() == 10


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in rows.bloom_prefilter(
            spark.range(200_000), spark.range(0, 200_000, 20), "id"
        ).collect()
    }
    assert candidate_ids >= set(range(0, 200_000, 20))
    assert len(candidate_ids) < 10_100


@pytest.mark.parametrize(
    ("broadcast_bytes", "sieve_keys", "is_split"),
    [(10**6, 0, False), (0, 10**6, True), (0, 10, False)],
)
def test_anti_join_returns_same_rows_for_each_strategy(
    spark, many_partitions, monkeypatch, capsys, broadcast_bytes, sieve_keys, is_split
):
    monkeypatch.setattr(rows, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(rows, "SIEVE_KEYS", sieve_keys)
    # A Bloom filter this small yields many false positives, which the exact anti join must retain.
    monkeypatch.setattr(rows, "_SIEVE_ADDRESS_BITS", 2)
    pages = [(page_id, f"text {page_id}") for page_id in [None, *range(500)]] * 2
    excluded_ids = make_df(
        spark, [(page_id,) for page_id in [None, 0, *range(0, 600, 5)]], "id long"
    )
    result = rows.anti_join(
        make_df(spark, pages, "id long, text string"), excluded_ids, "id"
    )
    result.explain()
    assert ("Union" in capsys.readouterr().out) == is_split
    expected = [
        (page_id, text) for page_id, text in pages if page_id is None or page_id % 5
    ]
    assert sorted_tuples(result, "id", "text") == sorted(expected, key=repr)


@pytest.mark.parametrize("width", [1, 3, 7])
def test_byte_ngrams_are_independent_of_chunk_boundaries(monkeypatch, width):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 4)
    texts = [b"", b"a", "a text that spans pieces é".encode(), b""]
    actual = [[] for _ in texts]
    for ngrams, lengths in batches.iter_byte_ngrams(texts, width, b"\xff"):
        for text_ngrams, chunk in zip(
            actual, np.split(ngrams, np.cumsum(lengths)[:-1]), strict=True
        ):
            text_ngrams += [int(ngram).to_bytes(width) for ngram in chunk]
    padded = [b"\xff" * (width - 1) + text + b"\xff" for text in texts]
    assert actual == [
        [text[start : start + width] for start in range(len(text) - width + 1)]
        for text in padded
    ]


def test_extracts_declared_language_and_visible_text_from_html(spark):
    pages = [
        (
            "<HTML xml:lang='de-AT'><script>a=\"</p>\"</script><!-- x --><nav>menu</nav><p>1 &lt; <b>2</b> &amp;lt;",
        ),
        ("<html>a < b<script>never closed" + "<script>" * 50_000,),
        (None,),
    ]
    extracted = make_df(spark, pages, "html string").select(
        web.declared_language("html"), web.visible_text("html")
    )
    assert set(map(tuple, extracted.collect())) == {
        ("de-AT", "\n1 < 2 &lt;"),
        (None, "a < b"),
        (None, None),
    }


def test_extracts_domain_and_top_level_folder_from_url(spark):
    urls = make_df(
        spark,
        [("http://A.b.Example.de.:80/x/y/z?q",), ("s://intranet/page",)],
        "url string",
    )
    url_parts = urls.select(
        web.host_suffix(web.url_host("url"), 2).alias("domain"),
        web.top_level_folder(web.url_path(F.col("url"))).alias("folder"),
    )
    assert sorted_tuples(url_parts, "domain", "folder") == [
        ("example.de", "/x/"),
        (None, "/"),
    ]
