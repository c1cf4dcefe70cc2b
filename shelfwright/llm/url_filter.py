"""Filter URLs using association rules mined from labelled examples.

FP-growth finds URL token itemsets that frequently co-occur with a verdict. Rules are pruned by support, confidence
and redundancy with shorter rules. An inverted index keys each rule by its rarest token, so a URL is tested against
only a few candidate rules. Manual rules take precedence over mined rules.

Every frequent token of every URL is considered. The number of itemsets doubles with each token, so two lossless
optimizations apply: tokens that occur in exactly the same rows are mined as one item, and if baskets are still too
large, rules are mined level-wise and extended only while they can still gain enough confidence.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.llm.rows import lookup_join
from shelfwright.llm.web import url_host, url_path, url_query
from shelfwright.operators.joins import flag_matches
from shelfwright.storage.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """A manual verdict for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def match_site_rule(url: Column | str, rules: Sequence[SiteRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    rule_matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def url_tokens(url: Column | str) -> Column:
    """Split a URL into distinct alphabetic and numeric tokens, prefixed with their component, e.g. ``host:shop``."""

    def tokenize_part(name: str, part: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+|[0-9]+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{name}:"), token))

    parts = {"host": url_host(url), "path": url_path(url), "query": url_query(url)}
    return F.array_distinct(
        F.concat(*(tokenize_part(name, part) for name, part in parts.items()))
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_count: int = 10,
    min_confidence: float = 0.8,
    min_gain: float = 0.02,
    max_tokens: int = 12,
) -> DataFrame:
    """Mine rules and return their ``tokens``, ``verdict``, ``confidence``, ``support`` and ``rarest`` token.

    ``labelled`` has ``url`` and ``verdict`` columns. All allow and block rows count, including duplicates. A rule must
    meet both ``min_support`` and ``min_count``, and its confidence must be at least ``min_gain`` above that of every
    parent rule (the same rule with one token removed). ``max_tokens`` selects the algorithm and never affects the
    result: FP-growth enumerates all frequent itemsets, so level-wise mining is used instead if any basket has more
    than ``max_tokens`` items and ``min_gain`` is positive.
    """
    examples = labelled.where(F.col("verdict").isin(ALLOW, BLOCK))
    examples, example_metrics = materialize_with_metrics(
        examples.select(
            F.monotonically_increasing_id().alias("row"),
            "verdict",
            url_tokens("url").alias("tokens"),
        ),
        n=F.count("*"),
        blocked=F.count_if(F.col("verdict") == BLOCK),
    )
    min_freq = max(min_count, math.ceil(min_support * example_metrics["n"]), 1)
    n_examples = max(example_metrics["n"], min_freq)
    occurrences = examples.select(
        "row", "verdict", F.explode_outer("tokens").alias("token")
    )
    # Tokens with identical row sets are mutually redundant, but only a positive min_gain stops them sharing a rule.
    fingerprint = F.bit_xor(F.xxhash64("row")) if min_gain > 0 else F.first("token")
    tokens = (
        occurrences.dropna(subset="token")
        .groupBy("token")
        .agg(F.count("*").alias("n"), fingerprint.alias("fingerprint"))
    )
    frequent_tokens = materialize(
        _group_equivalent_tokens(tokens.where(F.col("n") >= min_freq), occurrences)
    )

    items = F.sort_array(F.collect_set("leader")).alias("items")
    baskets = (
        lookup_join(occurrences, frequent_tokens, "token", "left")
        .groupBy("row", "verdict")
        .agg(items)
        .drop("row")
    )
    baskets, basket_metrics = materialize_with_metrics(
        baskets, n_long=F.count_if(F.size("items") > max_tokens)
    )
    if basket_metrics["n_long"] and min_gain > 0:
        rules = _mine_levelwise(baskets, min_freq, n_examples, min_confidence, min_gain)
    else:
        rules = _mine_with_fp_growth(baskets, min_freq, n_examples, min_confidence)
    return _expand_equivalent_tokens(
        _drop_redundant_rules(materialize(rules), min_gain), frequent_tokens
    )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return the ``host``, ``path``, manual ``rule`` and ``verdict`` for each row of ``page_id`` and ``url``.

    The verdict comes from a manual rule, falls back to the best mined rule, and defaults to allow. Mined rules rank
    by confidence, then support, then block before allow. The best one is always reported in ``mined_rule``,
    ``mined_verdict`` and ``confidence``. A null URL, or one without ``://``, has an empty host and path.
    """
    urls = pages.select("url").distinct().withColumn("present", url_tokens("url"))
    rank_key = F.struct(
        "confidence",
        "support",
        "verdict",
        (-F.size("tokens")).alias("brevity"),
        "tokens",
    )
    best_rules = (
        _matches(urls, mined_rules).groupBy("url").agg(F.max(rank_key).alias("best"))
    )
    pages_with_rules = lookup_join(
        pages.select("page_id", "url"), best_rules, "url", "left"
    )
    return pages_with_rules.withColumn(
        "written", match_site_rule("url", site_rules)
    ).select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.col("written.name").alias("rule"),
        F.coalesce("written.verdict", "best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("best.tokens", " & ").alias("mined_rule"),
        F.col("best.verdict").alias("mined_verdict"),
        "best.confidence",
    )


def _matches(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each URL to every rule whose tokens are all ``present`` in it, using the rarest token as the join key."""
    candidates = lookup_join(
        urls.withColumn("rarest", F.explode("present")), rule_index, "rarest"
    )
    return candidates.where(F.size(F.array_except("tokens", "present")) == 0)


def _group_equivalent_tokens(tokens: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each ``token`` with its count ``n`` and a ``leader`` (possibly itself) that has the same row set.

    Candidate leaders are found by fingerprint and verified against the rows, so hash collisions never merge tokens.
    """
    candidates = materialize(
        tokens.withColumn(
            "leader", F.min("token").over(Window.partitionBy("n", "fingerprint"))
        )
    )
    non_leaders = lookup_join(
        occurrences, candidates.where(F.col("token") != F.col("leader")), "token"
    )
    unmatched = non_leaders.join(
        occurrences.select("row", F.col("token").alias("leader")),
        ["row", "leader"],
        "left_anti",
    )
    leader = (
        F.when(F.col("strays"), F.col("token"))
        .otherwise(F.col("leader"))
        .alias("leader")
    )
    return flag_matches(
        candidates, unmatched.select("token").distinct(), "token", "strays"
    ).select("token", "n", leader)


def _mine_with_fp_growth(
    baskets: DataFrame, min_freq: int, n_examples: int, min_confidence: float
) -> DataFrame:
    """Mine all rules that meet the support and confidence thresholds."""
    # Subtract 0.5 so that rounding cannot raise the minimum count that FP-growth derives from minSupport.
    fp_growth = FPGrowth(
        minSupport=(min_freq - 0.5) / n_examples, minConfidence=min_confidence
    )
    model = fp_growth.fit(
        baskets.select(F.array_append("items", F.col("verdict")).alias("items"))
    )
    rules = model.associationRules.select(
        F.sort_array("antecedent").alias("tokens"),
        F.col("consequent")[0].alias("verdict"),
        "confidence",
        "support",
    )
    return rules.where(F.col("verdict").isin(ALLOW, BLOCK))


def _mine_levelwise(
    baskets: DataFrame,
    min_freq: int,
    n_examples: int,
    min_confidence: float,
    min_gain: float,
) -> DataFrame:
    """Mine the same rules as FP-growth, minus some redundant ones. Each rule's sub-rules are kept for comparison.

    A token that removes no counterexample from an itemset removes none from its supersets, so all those extensions
    are redundant. So is any extension of an itemset with too few counterexamples left to achieve ``min_gain``.
    """
    confidence_lower_bound = min_freq / (min_freq + F.col("n_wrong"))
    can_gain = (confidence_lower_bound < min_confidence) | (
        confidence_lower_bound + min_gain <= 1
    )
    rule_key = F.struct("tokens", "verdict").alias("rule")
    counts = (
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    unpivoted_counts = F.stack(
        F.lit(2), F.lit(ALLOW), ALLOW, BLOCK, F.lit(BLOCK), BLOCK, ALLOW
    )
    frontier = materialize(baskets.groupBy("items").agg(*counts)).select(
        "items",
        F.array().cast("array<string>").alias("tokens"),
        unpivoted_counts.alias("verdict", "n_right", "n_wrong"),
    )
    levels = []
    while True:
        extended = _extend_itemsets(frontier)
        sums = (F.sum(name).alias(name) for name in ("n_right", "n_wrong"))
        level = (
            extended.groupBy("tokens", "verdict")
            .agg(*sums)
            .where(F.col("n_right") >= min_freq)
        )
        if levels:
            level = _prune_itemsets(level, levels[-1].where(can_gain))
        level, metrics = materialize_with_metrics(level, n_growing=F.count_if(can_gain))
        levels.append(level)
        if not metrics["n_growing"]:
            break
        frontier = lookup_join(
            extended.select("*", rule_key),
            level.where(can_gain).select(rule_key),
            "rule",
            "left_semi",
        )
    confidence = (F.col("n_right") / (F.col("n_right") + F.col("n_wrong"))).alias(
        "confidence"
    )
    support = (F.col("n_right") / n_examples).alias("support")
    rules = reduce(DataFrame.unionByName, levels).select(
        "tokens", "verdict", confidence, support
    )
    return rules.where(F.col("confidence") >= min_confidence)


def _extend_itemsets(frontier: DataFrame) -> DataFrame:
    """Explode ``items``, appending each item to ``tokens`` and keeping only the items after it."""
    return frontier.select("*", F.posexplode("items").alias("place", "item")).select(
        F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
        F.array_append("tokens", F.col("item")).alias("tokens"),
        "verdict",
        "n_right",
        "n_wrong",
    )


def _prune_itemsets(level: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep itemsets whose immediate subsets are all in ``previous_level`` and all have more counterexamples."""
    parents = previous_level.select(
        F.col("tokens").alias("rest"), "verdict", F.col("n_wrong").alias("rival")
    )
    improved = (
        _explode_rule_subsets(level)
        .join(parents, ["rest", "verdict"])
        .where(F.col("n_wrong") < F.col("rival"))
    )
    return (
        improved.groupBy(*level.columns)
        .count()
        .where(F.col("count") == F.size("tokens"))
        .drop("count")
    )


def _drop_redundant_rules(rules: DataFrame, min_gain: float) -> DataFrame:
    parents = rules.select(
        F.col("tokens").alias("rest"), "verdict", F.col("confidence").alias("rival")
    )
    redundant = (
        _explode_rule_subsets(rules)
        .join(parents, ["rest", "verdict"])
        .where(F.col("confidence") < F.col("rival") + min_gain)
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _explode_rule_subsets(rules: DataFrame) -> DataFrame:
    """Explode each rule into one row per token, with the remaining tokens in ``rest``."""
    return rules.withColumn("token", F.explode("tokens")).withColumn(
        "rest", F.array_remove("tokens", F.col("token"))
    )


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Expand rules over leaders into one rule per combination of equivalent tokens, each with its ``rarest`` token."""
    rules, metrics = materialize_with_metrics(rules, longest=F.max(F.size("tokens")))
    groups = frequent_tokens.groupBy("leader").agg(
        F.collect_list(F.struct("n", "token")).alias("group")
    )
    postings = rules.withColumn("leader", F.explode("tokens")).join(groups, "leader")
    expanded = postings.groupBy(*rules.columns).agg(
        F.collect_list("group").alias("groups")
    )
    choice_columns = [
        f"choice_{position}" for position in range(metrics["longest"] or 1)
    ]
    for position, name in enumerate(choice_columns):
        expanded = expanded.withColumn(name, F.explode_outer(F.get("groups", position)))
    chosen = F.array_compact(F.array(*choice_columns))
    tokens = F.sort_array(chosen["token"]).alias("tokens")
    rarest = F.array_min(chosen)["token"].alias("rarest")
    return expanded.select(tokens, "verdict", "confidence", "support", rarest)
