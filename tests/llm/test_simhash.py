"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
import re
from itertools import combinations

import xxhash

from shelfwright.llm import queries, simhash
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_df,
    random_words,
)
from tests.support.catalogs import read_rows
from tests.support.results import collect_rows, sorted_tuples


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(tokens) - 2, 1) if tokens else 0)
    hashes = [
        f"{xxhash.xxh64(' '.join(tokens[start : start + 3]).encode(), 42).intdigest():064b}"
        for start in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and b not in components[
            a
        ]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (doc_id, fingerprints[doc_id], min(group), len(group))
        for doc_id, group in components.items()
    ]


def test_simhash_job_matches_all_pairs_reference(spark, corpus_dir):
    groups = reference_groups(
        {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    )
    result = queries.simhash_near_dedup(spark, corpus_dir)
    expected = [
        (doc_id, f"{fingerprint:016x}", *group)
        for doc_id, fingerprint, *group in groups
    ]
    assert sorted_tuples(result, *result.columns) == sorted(expected, key=repr)


def test_small_tile_and_lane_sizes_preserve_connected_components(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 3)
    monkeypatch.setattr(simhash, "LANE_SIZE", 20)
    words, texts = random_words(400, 0), {}
    for step in range(300):
        words[step * 37 % 400] = f"edit{step}"
        texts[step * 7 % 300] = " ".join(words)
    expected = [
        (doc_id, component) for doc_id, _, component, _ in reference_groups(texts)
    ]
    result = simhash.find_near_duplicate_groups(documents(spark, texts.items()))
    assert sorted_tuples(result, "doc_id", "component_id") == sorted(expected, key=repr)
    assert 10 < len({component for _, component in expected}) < 150


def test_tile_pairs_are_pruned_by_popcount_difference(spark):
    rng = random.Random(0)
    rows = [(rng.getrandbits(63),) for _ in range(500)]
    tile_pairs = collect_rows(
        simhash.build_candidate_tile_pairs(
            make_df(spark, rows, "fingerprint long"), len(rows), 3
        )
    )
    popcount_diffs = {
        b.bit_count() - a.bit_count()
        for pair in tile_pairs
        for a in pair["left"]
        for b in pair["right"]
    }
    assert popcount_diffs == {0, 1, 2, 3}


def test_candidates_include_all_close_pairs_for_large_corpus(spark):
    rng = random.Random(0)
    originals = [rng.getrandbits(64) - 2**63 for _ in range(500)]
    close_pairs = {
        frozenset([value, value ^ sum(2**bit for bit in rng.sample(range(63), 3))])
        for value in originals
    }
    fingerprints_df = make_df(
        spark, [(value,) for pair in close_pairs for value in pair], "fingerprint long"
    )
    tile_pairs = collect_rows(
        simhash.build_candidate_tile_pairs(fingerprints_df, n_values=10**11, radius=3)
    )
    candidate_pairs = {
        frozenset([a, b])
        for pair in tile_pairs
        for a in pair["left"]
        for b in pair["right"]
        if a != b
    }
    assert close_pairs <= candidate_pairs and len(candidate_pairs) < 1.1 * len(
        close_pairs
    )


def test_edge_case_fingerprints_match_reference():
    for text in (
        "",
        " \n",
        "One",
        "two Words",
        "a b a b",
        "É\u00a0\x1c\x85 😀 x\vy",
        LONG_TEXT,
    ):
        assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_deduplication_keeps_one_row_per_edge_case_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted_tuples(deduplicated_df, "doc_id") == [
        (-9,),
        (1,),
        (4,),
        (6,),
        (7,),
        (8,),
        (8,),
        (None,),
    ]
    assert simhash.find_near_duplicate_groups(odd_docs).count() == len(EDGE_CASE_ROWS)
