"""Tests that sketches and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from shelfwright.plans import estimates, estimates_sql
from shelfwright.plans.inspection import review_sample
from shelfwright.storage.workspace import Workspace
from tests.support.catalogs import (
    add_file,
    make_published_tables,
    read_rows,
    make_release_row,
)
from tests.support.results import rows_by_key, collect_rows, run_sql, sorted_tuples


@pytest.fixture(params=["messy", "sf0.1", "empty"])
def data_dir(request, messy_dir, sample_data, catalog):
    return {"messy": messy_dir, "empty": catalog()}.get(
        request.param, str(sample_data / request.param)
    )


def assert_close(estimated, exact, keys, measures):
    estimated = sorted_tuples(
        estimated, *keys, *(f"approx_{name}" for name in measures)
    )
    for actual, expected in zip(
        estimated, sorted_tuples(exact, *keys, *measures), strict=True
    ):
        assert actual[: len(keys)] == expected[: len(keys)]
        assert actual[len(keys) :] == pytest.approx(expected[len(keys) :], rel=0.03)


def test_facet_estimates(spark, data_dir):
    exact = run_sql(data_dir, estimates_sql.EXACT_FACET_PARTICIPANTS)
    estimated_df = estimates.approx_facet_participants(spark, data_dir)
    assert_close(
        estimated_df, exact, ("facet", "facet_value"), ("participants", "documents")
    )


def test_release_reach(spark, data_dir):
    exact = run_sql(data_dir, estimates_sql.EXACT_RELEASE_REACH)
    estimated_df = estimates.approx_release_reach(spark, data_dir)
    assert_close(
        estimated_df, exact, ("release_version",), ("participants", "cumulative")
    )


def test_stored_sketches_estimate_reach_for_any_release_range(spark, catalog, work_dir):
    tables = make_published_tables("a", "b", "c") | {
        "participant": [(1,), (2,), (3,)],
        "file_participant": [(1, 1), (2, 2), (3, 2), (3, 3)],
        "ar_file_info": [
            make_release_row(1, "1.0"),
            make_release_row(2, "2.0", sunset="3.0"),
            make_release_row(3, "3.0"),
        ],
    }
    estimates.approx_release_reach(spark, catalog(**tables), work_dir)
    sketches_df = Workspace(spark, work_dir).table("release_reach").read()
    expected = {(1, 3): 3, (2, 3): 2, (2, 2): 1, (4, 5): 0}
    assert {
        bounds: estimates.estimate_reach_between(sketches_df, *map(Decimal, bounds))
        for bounds in expected
    } == expected


def test_size_quantiles(spark, data_dir):
    exact = rows_by_key(
        run_sql(data_dir, estimates_sql.LIVE_SIZES_BY_FORMAT), "data_format"
    )
    estimated = rows_by_key(
        estimates.approx_file_size_quantiles(spark, data_dir), "data_format"
    )
    assert set(estimated) == set(exact)
    for data_format, row in estimated.items():
        sizes = exact[data_format]["sizes"]
        assert (row["n_files"], row["max_size"]) == (len(sizes), sizes[-1])
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in sizes
            assert bisect_left(sizes, row[name]) <= (quantile + 0.002) * len(sizes) + 1
            assert bisect_right(sizes, row[name]) >= (quantile - 0.002) * len(sizes) - 1


def test_sample_covers_every_stratum_and_weights_sum_to_population_size(
    spark, data_dir
):
    stored = rows_by_key(read_rows(data_dir, "file_cases"))
    stratum_sizes = Counter(sorted_tuples(stored.values(), "data_category", "access"))
    sample = rows_by_key(review_sample(spark, data_dir, per_stratum=2)).values()
    assert Counter(sorted_tuples(sample, "data_category", "access")) == {
        key: min(n, 2) for key, n in stratum_sizes.items()
    }
    assert all(
        row["stratum_size"] == stratum_sizes[row["data_category"], row["access"]]
        for row in sample
    )
    assert all(row["file_name"] == stored[row["doc_id"]]["file_name"] for row in sample)
    assert sum(row["weight"] for row in sample) == pytest.approx(len(stored))


def test_sample_depends_on_seed_but_not_on_row_or_id_order(spark, catalog):
    documents = [(f"{i:04d}",) for i in range(2_000)]
    ordered_dir = catalog(file_cases=documents)
    reordered_dir = catalog()
    for offset in range(3):
        add_file(reordered_dir, "file_cases", documents[::-1][offset::3])

    def sample_doc_ids(catalog_dir, seed):
        return {
            row["doc_id"]
            for row in collect_rows(review_sample(spark, catalog_dir, 400, seed))
        }

    baseline_ids = sample_doc_ids(ordered_dir, 1)
    assert baseline_ids == sample_doc_ids(reordered_dir, 1)
    assert len(baseline_ids & sample_doc_ids(ordered_dir, 2)) == pytest.approx(
        80, abs=30
    )
    assert sum(doc_id < "1000" for doc_id in baseline_ids) == pytest.approx(200, abs=36)


def test_quantiles_preserve_sizes_beyond_double_precision(spark, catalog):
    tables = make_published_tables("a") | {
        "data_file": [(1, "a", "name", 2**53 + 1)],
        "metadata_type": [(1,)],
    }
    (row,) = collect_rows(
        estimates.approx_file_size_quantiles(spark, catalog(**tables))
    )
    assert {row[name] for name in estimates.QUANTILES} == {2**53 + 1}
