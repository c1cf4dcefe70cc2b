"""Tests comparing the distributed operators with plain Python implementations on multi-partition data."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest

from shelfwright.operators import graphs, ordering, unions
from shelfwright.operators.intervals import merge_intervals
from shelfwright.operators.similarity import find_candidate_pairs, find_similar_sets
from tests.support.brute_force import find_connected_components
from tests.support.results import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def numbers(spark):
    """Return a factory that builds a DataFrame of 64-bit integers from tuples."""

    def make_df(rows, *columns):
        schema = pa.schema([(name, pa.int64()) for name in columns])
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        )
        return spark.createDataFrame(table).repartition(8)

    return make_df


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.mark.parametrize("n_rows", [0, 3, 500])
def test_rows_are_numbered_and_sorted(numbers, draw, n_rows):
    values = [draw.choice([0, draw.randrange(100)]) for _ in range(n_rows)]
    numbered_df, count = ordering.number_rows(
        numbers(zip(values), "value"), ["value"], "place"
    )
    assert count == n_rows
    assert [(row.place, row.value) for row in numbered_df.collect()] == list(
        enumerate(sorted(values), 1)
    )


def test_running_offsets(numbers, draw):
    sizes = [draw.randrange(2**33) for _ in range(300)]
    offsets_df = ordering.with_running_offset(
        numbers(enumerate(sizes), "turn", "size"), ["turn"], "size", "offset"
    )
    assert sorted(sorted_tuples(offsets_df, "turn", "offset")) == list(
        enumerate(accumulate(sizes[:-1], initial=0))
    )


@pytest.mark.parametrize("max_group_rows", [0, 20, 10_000])
def test_lag_and_lead_span_chunks_of_large_groups(
    numbers, draw, monkeypatch, max_group_rows
):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", max_group_rows)
    rows = [
        (draw.choice([0, 7, draw.randrange(40)]), seq_no, draw.choice([None, seq_no]))
        for seq_no in range(400)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        padded_values = [None, *({"value": value} for _, _, value in group), None]
        expected += [
            dict(
                turn=seq_no,
                position=n,
                group_size=len(group),
                previous=padded_values[n - 1],
                next=padded_values[n + 1],
            )
            for n, (_, seq_no, _) in enumerate(group, 1)
        ]
    result_df = ordering.sequence_groups(
        numbers(rows, "key", "turn", "value"), "key", ["turn"], ["value"]
    )
    assert_same_rows(result_df.drop("key", "value"), expected)


@pytest.mark.parametrize("gap", [0, 4])
def test_merges_intervals_within_gap(numbers, draw, gap):
    starts = [(draw.randrange(3), draw.randrange(-150, 150)) for _ in range(120)]
    intervals = [
        (key, start, start + draw.choice([0, 1, 2, 20]), 1) for key, start in starts
    ]
    expected = []
    for key, start, end, _ in sorted(intervals):
        last = expected[-1] if expected and expected[-1]["key"] == key else None
        if last and start <= last["end"] + gap:
            last |= {"end": max(end, last["end"]), "weight": last["weight"] + 1}
        else:
            expected.append(
                dict(
                    key=key,
                    span_no=last["span_no"] + 1 if last else 1,
                    start=start,
                    end=end,
                    weight=1,
                )
            )
    assert_same_rows(
        merge_intervals(
            numbers(intervals, "key", "start", "end", "weight"), ["key"], gap
        ),
        expected,
    )


def test_connected_components_of_paths_and_stars_spanning_partitions(
    numbers, draw, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_BLOCK", 1)
    edges = [
        *pairwise(range(300)),
        *((2**40, leaf) for leaf in range(400, 600)),
        *((draw.randrange(-200, 0), draw.randrange(-200, 0)) for _ in range(90)),
    ]
    labels = rows_by_key(graphs.connected_components(numbers(edges, "a", "b")), "node")
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(labels) == set(expected)
    for members in expected.values():
        (label,) = {labels[node]["component"] for node in members}
        assert label in members


def test_pointer_chains_resolve_to_terminal_nodes(numbers, draw):
    pointers = (
        dict(pairwise(range(70)))
        | {node: draw.randrange(70) for node in range(100, 150)}
        | {200: 201}
    )
    resolved_rows = collect_rows(
        graphs.resolve_pointer_chains(numbers(pointers.items(), "node", "target"))
    )
    expected = []
    for node in pointers:
        target, hops = node, 0
        while target in pointers:
            target, hops = pointers[target], hops + 1
        expected.append({"node": node, "target": target, "hops": hops})
    assert_same_rows(resolved_rows, expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(numbers, draw, threshold):
    sets = []
    for size in [1, 2, 3, 4, 5, 8, 9, 10, 20, 40] * 2:
        base_set = {0, *draw.sample(range(60), size - 1)}
        sets += [
            base_set ^ set(draw.sample(range(1, 60), n_changes))
            for n_changes in (0, 0, 1, 1, 2, 5)
        ]
    members = [
        (set_id, member) for set_id, elements in enumerate(sets) for member in elements
    ]
    expected = [
        {"a": a, "b": b, "n_shared": len(set_a & set_b), "n_either": len(set_a | set_b)}
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    assert_same_rows(
        find_similar_sets(numbers(members, "set_id", "member"), threshold), expected
    )


def test_overlapping_sets_yield_few_candidates_with_high_recall(numbers, draw):
    sets = [draw.sample(range(200), 20) for _ in range(4_000)]
    threshold_pairs = {(set_id, len(sets) + set_id) for set_id in range(200)}
    sets += [elements[:16] for elements in sets[:200]] + [sets[300]]
    members_df = numbers(
        [
            (set_id, member)
            for set_id, elements in enumerate(sets)
            for member in elements
        ],
        "set_id",
        "member",
    )
    assert (
        find_candidate_pairs(members_df, Fraction(4, 5)).count()
        < 0.002 * len(sets) ** 2 / 2
    )
    similar_pairs = {
        (row.a, row.b)
        for row in find_similar_sets(members_df, Fraction(4, 5)).collect()
    }
    assert (300, 4_200) in similar_pairs and similar_pairs - {
        (300, 4_200)
    } <= threshold_pairs
    assert len(similar_pairs) > 0.99 * len(threshold_pairs)


@pytest.mark.parametrize("max_copies", [0, 10, 1_000])
def test_union_counts_are_exact_for_any_replication_limit(
    numbers, draw, monkeypatch, max_copies
):
    monkeypatch.setattr(unions, "MAX_COPIES", max_copies)
    members = [
        (draw.choice([0, 1, draw.randrange(40)]), draw.randrange(80))
        for _ in range(150)
    ]
    union_sets = {
        (draw.randrange(60), draw.choice([0, 1, 99, draw.randrange(40)]))
        for _ in range(200)
    }
    union_members = {
        (union_id, member)
        for union_id, join_key in union_sets
        for set_id, member in members
        if set_id == join_key
    }
    counts_df = unions.count_union_members(
        numbers(union_sets, "union_id", "set_id"), numbers(members, "set_id", "member")
    )
    assert counts_df.columns == ["union_id", "count"]
    assert sorted(sorted_tuples(counts_df, "union_id", "count")) == sorted(
        Counter(union_id for union_id, _ in union_members).items()
    )
