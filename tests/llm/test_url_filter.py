"""Tests for manual and mined URL filter rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfwright.llm import queries, queries_sql
from shelfwright.llm.url_filter import classify_urls, mine_rules
from tests.llm.corpora import run_corpus_sql, make_df, random_words
from tests.support.results import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    sorted_tuples,
)

LABELLED_SCHEMA = "url string, verdict string"
PAGE_SCHEMA = "page_id long, url string, verdict string, tokens string"


def reference_rules(examples, least, min_gain=0.02):
    rule_counts, itemset_counts = Counter(), Counter()
    for (tokens, verdict), count in Counter(
        (tuple(tokens), verdict) for tokens, verdict in examples
    ).items():
        for itemset in (
            itemset
            for n in range(len(tokens))
            for itemset in combinations(tokens, n + 1)
        ):
            rule_counts[itemset, verdict] += count
            itemset_counts[itemset] += count
    rules = {
        (itemset, verdict): (count / itemset_counts[itemset], count / len(examples))
        for (itemset, verdict), count in rule_counts.items()
        if count >= least and count / itemset_counts[itemset] >= 0.8
    }

    def is_redundant(itemset, verdict):
        parent_confidences = [
            rules[subset, verdict][0]
            for subset in combinations(itemset, len(itemset) - 1)
            if (subset, verdict) in rules
        ]
        return any(
            rules[itemset, verdict][0] < confidence + min_gain
            for confidence in parent_confidences
        )

    return {rule: metrics for rule, metrics in rules.items() if not is_redundant(*rule)}


def make_labelled_paths_df(spark, paths):
    return make_df(
        spark,
        [("http:///" + "/".join(segments), verdict) for segments, verdict in paths],
        LABELLED_SCHEMA,
    )


def assert_rules_match_reference(rules_df, paths, **thresholds):
    examples = [
        (sorted(f"path:{segment}" for segment in segments), verdict)
        for segments, verdict in paths
    ]
    actual = [
        ((tuple(row["tokens"]), row["verdict"]), (row["confidence"], row["support"]))
        for row in collect_rows(rules_df)
    ]
    assert sorted(actual) == sorted(reference_rules(examples, **thresholds).items())


def test_url_filter_job_applies_manual_rules_first(spark, corpus_dir):
    result = queries.url_filter(spark, corpus_dir)
    expected = run_corpus_sql(corpus_dir, queries_sql.MANUAL_URL_RULES)
    assert_same_rows(result.select("page_id", "host", "path", "rule"), expected)
    manual_verdicts = {
        rule.host + rule.path: rule.verdict for rule in queries.SITE_RULES
    }
    assert all(
        row["verdict"]
        == manual_verdicts.get(row["rule"], row["mined_verdict"] or "allow")
        for row in collect_rows(result)
    )


def test_rule_mining_and_classification_match_brute_force_reference(
    spark, many_partitions
):
    rng = random.Random(0)
    choices = (
        ["free", "news", "shop"],
        ["example", "test"],
        ["bets", "books", "maps", "tools"],
        ["id", "ref"],
    )
    url_parts = [[rng.choice(options) for options in choices] for _ in range(800)]
    urls = [
        f"http://{name}.{suffix}/{segment}?{key}"
        for name, suffix, segment, key in url_parts
    ]
    tokens = [
        sorted(
            map(":".join, zip(["host", "host", "path", "query"], parts, strict=True))
        )
        for parts in url_parts
    ]
    true_labels = [
        "block" if {"free", "bets"} <= set(parts) else "allow" for parts in url_parts
    ]
    noisy_labels = [
        verdict if rng.random() > 0.1 else rng.choice(["allow", "block"])
        for verdict in true_labels[:600]
    ]

    rules_df = mine_rules(make_df(spark, zip(urls, noisy_labels), LABELLED_SCHEMA))
    expected = reference_rules(list(zip(tokens, noisy_labels)), least=10)
    actual = {
        (tuple(row["tokens"]), row["verdict"]): (row["confidence"], row["support"])
        for row in collect_rows(rules_df)
    }
    assert actual == expected

    classified = rows_by_key(
        classify_urls(
            make_df(spark, list(enumerate(urls))[600:], PAGE_SCHEMA), rules_df
        ),
        "page_id",
    )
    assert [
        classified[page_id]["verdict"] for page_id in range(600, 800)
    ] == true_labels[600:]
    for page_id, row in classified.items():
        confidences = [
            metrics[0]
            for (itemset, _), metrics in expected.items()
            if set(itemset) <= set(tokens[page_id])
        ]
        assert row["confidence"] == pytest.approx(max(confidences, default=None))


def test_tokens_excluded_from_mining_still_count_toward_support_and_confidence(spark):
    counts = {
        ("shop", "block"): 20,
        ("shop.safe", "allow"): 20,
        ("bets", "block"): 18,
        ("bets.safe", "allow"): 2,
    }
    counts[("safe", "allow")] = 20
    labelled = [
        (f"http://{host}/", verdict)
        for (host, verdict), n in counts.items()
        for _ in range(n)
    ]
    rules_df = mine_rules(make_df(spark, labelled, LABELLED_SCHEMA), max_tokens=1)
    actual = {
        (*row["tokens"], row["verdict"]): (row["confidence"], row["support"])
        for row in collect_rows(rules_df)
    }
    assert actual == {
        ("host:safe", "allow"): (1.0, 42 / 80),
        ("host:bets", "block"): (18 / 20, 18 / 80),
    }


@pytest.mark.parametrize(
    "also_elsewhere", [False, True], ids=["own template", "shared template"]
)
def test_discriminative_token_is_mined_despite_long_path_template(
    spark, also_elsewhere
):
    template = random_words(14, "template")
    paths = [([*template, "casino"], "block")] * 30 + [(template, "allow")] * 970
    paths += [(["spam"], "block")] * 870 + [(["news"], "allow")] * 1116
    paths += [([word if also_elsewhere else "news"], "allow") for word in template]
    rules_df = mine_rules(make_labelled_paths_df(spark, paths))
    assert_rules_match_reference(rules_df, paths, least=15)
    pages = make_labelled_paths_df(spark, paths[29:31]).withColumnRenamed(
        "verdict", "page_id"
    )
    assert sorted_tuples(classify_urls(pages, rules_df), "page_id", "verdict") == [
        ("allow", "allow"),
        ("block", "block"),
    ]


@pytest.mark.parametrize(
    ("max_tokens", "min_gain"), [(12, 0.02), (1, 0.02), (1, 0.15), (1, 0)]
)
def test_both_mining_methods_match_reference(
    spark, many_partitions, max_tokens, min_gain
):
    rng = random.Random(2)
    groups = ["ab", "cd", "e", "f", "g"]
    samples = [
        "".join(group for group in groups if rng.random() < 0.6) for _ in range(500)
    ]
    paths = [
        (
            sample,
            (
                "block"
                if (set("acef") <= set(sample)) != (rng.random() < 0.1)
                else "allow"
            ),
        )
        for sample in samples
    ]
    rules_df = mine_rules(
        make_labelled_paths_df(spark, paths), min_gain=min_gain, max_tokens=max_tokens
    )
    assert_rules_match_reference(rules_df, paths, least=10, min_gain=min_gain)


def test_mines_sixty_frequent_tokens_with_distinct_row_sets_despite_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda row: F.lit(0))
    template = sorted(set(random_words(60, "template")))
    paths = [([*template, "casino"], "block")] * 30 + [
        (template, "allow"),
        (["casino"], "allow"),
    ] * 30
    rules_df = mine_rules(
        make_labelled_paths_df(spark, paths + [([word], "allow") for word in template])
    )
    actual = {
        (frozenset(row["tokens"]), row["verdict"], row["confidence"])
        for row in collect_rows(rules_df)
    }
    assert actual == {
        (frozenset({"path:casino", f"path:{word}"}), "block", 1.0) for word in template
    }


def test_classifies_edge_case_urls(spark):
    long_path = "/" + "/".join(random_words(3000, 0))
    labelled = [(f"http://spam.test{long_path}", "block")] * 10 + [
        (None, "block"),
        ("http://a.test/", None),
    ]
    cases = {
        None: ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://a.NET": ("a.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.Example.net/en/?u=x://b/c": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/\n#/en/": ("example.net", "/EN/\n", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        f"http://spam.test{long_path}": ("spam.test", long_path, None, "block"),
    }
    pages = make_df(spark, [(None, url) for url in cases] * 2, PAGE_SCHEMA)
    classified_df = classify_urls(
        pages, mine_rules(make_df(spark, labelled, LABELLED_SCHEMA)), queries.SITE_RULES
    )
    assert sorted_tuples(classified_df, "host", "path", "rule", "verdict") == sorted(
        [*cases.values()] * 2, key=repr
    )
