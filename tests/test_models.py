"""Tests for the models, evaluated on held-out files from the latest release."""

import math
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from shelfwright.errors import CatalogError
from shelfwright.plans import models, models_sql
from tests.support.catalogs import make_published_tables, read_rows, make_release_row
from tests.support.results import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    run_sql,
    sorted_tuples,
)


def split_train_test(rows):
    return (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )


def test_type_suggestions_outperform_extension_baseline(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    files = read_rows(data_dir, "data_file")
    extensions = {
        row["file_id"]: (row["file_name"] or "").rpartition(".")[2] for row in files
    }
    train, test = split_train_test(
        collect_rows(models.data_type_suggestion(spark, str(data_dir)))
    )
    type_counts_by_extension = defaultdict(Counter)
    for row in train:
        type_counts_by_extension[extensions[row["file_id"]]][row["known_type"]] += 1
    baseline = {
        extension: counts.most_common(1)[0][0]
        for extension, counts in type_counts_by_extension.items()
    }

    accuracy = mean(row["suggested_type"] == row["known_type"] for row in test)
    assert accuracy >= 0.9
    assert (
        accuracy
        >= mean(
            baseline.get(extensions[row["file_id"]]) == row["known_type"]
            for row in test
        )
        + 0.1
    )


def test_every_file_gets_a_type_from_training_labels(spark, messy_dir):
    result_df = models.data_type_suggestion(spark, messy_dir)
    assert_same_rows(
        result_df.select("file_id", "known_type", "split"),
        run_sql(messy_dir, models_sql.LABELLED_FILES),
    )
    rows = collect_rows(result_df)
    training_labels = {row["known_type"] for row in rows if row["split"] == "train"}
    assert all(
        row["suggested_type"] in training_labels and 0 <= row["confidence"] <= 1
        for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, catalog):
    tables = make_published_tables("a", "b") | {
        "metadata_type": [
            {"metadata_type_id": 1, "data_type": "Old"},
            {"metadata_type_id": 2, "data_type": "New"},
        ],
        "ar_file_info": [make_release_row(1), make_release_row(2, "2.0", kind=2)],
    }
    result_df = models.data_type_suggestion(spark, catalog(**tables))
    assert sorted_tuples(result_df, "split", "suggested_type", "confidence") == [
        ("test", "Old", 1.0),
        ("train", "Old", 1.0),
    ]


def test_empty_training_set_gives_null_suggestions_and_size_model_error(spark, catalog):
    data_dir = catalog(**make_published_tables("a"))
    result_df = models.data_type_suggestion(spark, data_dir)
    assert sorted_tuples(result_df, "split", "suggested_type", "confidence") == [
        ("test", None, None)
    ]
    with pytest.raises(CatalogError):
        models.file_size_model(spark, data_dir)


def test_size_model_outperforms_median_baseline(spark, sample_data):
    rows = collect_rows(models.file_size_model(spark, str(sample_data / "sf0.01")))
    train, test = split_train_test(rows)
    baseline = median(row["log_size"] for row in train)
    median_abs_error = median(
        abs(row["log_size"] - row["expected_log_size"]) for row in test
    )
    assert (
        median_abs_error <= median(abs(row["log_size"] - baseline) for row in test) / 4
    )
    assert {
        row["suspect"] == (row["log_size"] < row["expected_log_size"] - 2)
        for row in rows
    } == {True}
    assert any(row["suspect"] for row in rows)


def test_every_live_file_with_a_size_gets_a_finite_prediction(spark, messy_dir):
    result_df = models.file_size_model(spark, messy_dir)
    assert_same_rows(
        result_df.drop("expected_log_size", "suspect"),
        run_sql(messy_dir, models_sql.SIZED_FILES),
    )
    assert all(
        math.isfinite(row["expected_log_size"]) for row in collect_rows(result_df)
    )


def test_size_model_falls_back_to_type_and_format_for_unseen_metadata_type(
    spark, catalog
):
    sizes = [10**9] * 5 + [10**3] * 7 + [10**3]
    metadata_types = [("Scope", "Slide"), ("Scope", "Table"), ("New scope", "Slide")]
    data_dir = catalog(
        data_file=[
            {"file_id": key, "file_size": size} for key, size in enumerate(sizes)
        ],
        metadata_type=[
            dict(metadata_type_id=n, platform=p, data_type=t)
            for n, (p, t) in enumerate(metadata_types)
        ],
        ar_file_info=[make_release_row(key, kind=int(key >= 5)) for key in range(12)]
        + [make_release_row(12, "2.0", kind=2)],
    )
    prediction = rows_by_key(models.file_size_model(spark, data_dir), "file_id")[12]
    assert (
        prediction["split"],
        prediction["expected_log_size"],
        prediction["suspect"],
    ) == ("test", 9.0, True)


def test_association_rule_thresholds_are_inclusive(spark, catalog):
    links = [(1, participant_id) for participant_id in range(5)] + [
        (2, participant_id) for participant_id in range(2, 60)
    ]
    tables = make_published_tables("a", "b") | {
        "participant": [(participant_id,) for participant_id in range(60)],
        "file_participant": links,
        "metadata_type": [(1, "open", None, "Rare"), (2, "open", None, "Common")],
        "ar_file_info": [make_release_row(1, kind=1), make_release_row(2, kind=2)],
    }
    rules_df = models.strategy_association_rules(spark, catalog(**tables))
    assert sorted_tuples(
        rules_df, "antecedent", "consequent", "n_both", "n_lacking"
    ) == [(["Rare"], "Common", 3, 2)]
