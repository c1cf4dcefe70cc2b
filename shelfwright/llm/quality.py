"""Quality classification using hierarchical empirical Bayes.

A good document is well formed and not toxic. For each criterion, a logistic classifier provides a likelihood ratio.
The prior comes from related documents: the folder mean is shrunk towards the host mean, which is shrunk towards the
corpus mean. The shrinkage strength at each level is estimated from the corpus by comparing between-group and
within-group variance. Sites with few documents therefore stay near the global prior, and the site matters only to
the extent that sites really differ. A document's own score is excluded from its prior (leave-one-out).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.batches import map_text_batches, matrix_to_list_array
from shelfwright.llm.logistic import Logistic
from shelfwright.llm.quality_evidence import (
    MAX_TOXIC_KEYWORDS,
    N_CUE_FEATURES,
    N_FORM_FEATURES,
    Cues,
    extract_surface_features,
)
from shelfwright.llm.rows import lookup_join
from shelfwright.llm.web import top_level_folder
from shelfwright.operators.joins import skew_join
from shelfwright.storage.scratch import materialize, materialize_with_metrics

MAX_LABELLED = 20_000

# Bounds on the prior strength, as a pseudo-count of documents. The default applies when it cannot be estimated.
_WEAKEST_PRIOR = 2.0
_DEFAULT_PRIOR = 20.0
_STRONGEST_PRIOR = 10_000.0
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Classifiers for well-formedness (``form``) and ``toxicity``, with the toxic keywords (``cues``)."""

    form: Logistic
    toxicity: Logistic
    cues: Cues

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = MAX_LABELLED,
        max_keywords: int = MAX_TOXIC_KEYWORDS,
    ) -> "QualityModel":
        """Fit on at most ``max_labelled`` documents, sampled by id hash; only their features are collected.

        ``labels`` has ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``. Null labels are ignored. Multiple
        labels for a document are averaged, and toxicity is decided by majority vote. Texts are deduplicated.
        Without labels every text is well formed with probability 0.5, and without keywords no text is toxic.
        """
        sample = _sample_labelled_texts(docs, labels, max_labelled)
        keywords = Cues.learn(sample, max_keywords)

        def featurize_batch(
            texts: list[bytes], toxic: list[bool | None]
        ) -> dict[str, pa.Array]:
            features = [
                extract_surface_features(text) + keywords.features(text, label)
                for text, label in zip(texts, toxic, strict=True)
            ]
            return {"features": matrix_to_list_array(np.array(features))}

        rows = map_text_batches(
            sample,
            ["text_hash", "good", "toxic"],
            featurize_batch,
            "features array<double>",
            passed=["toxic"],
        )
        rows = (
            rows.withColumn("toxic", F.col("toxic").cast("double"))
            .toArrow()
            .sort_by("text_hash")
        )
        features = (
            rows["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, N_FORM_FEATURES + N_CUE_FEATURES)
        )
        surface_features, keyword_features = np.hsplit(features, [N_FORM_FEATURES])
        non_toxic_model = Logistic.constant(N_CUE_FEATURES, math.log(_MIN_PROBABILITY))
        toxicity_model = (
            Logistic.fit(keyword_features, rows["toxic"].to_numpy())
            if keywords.counts
            else non_toxic_model
        )
        return cls(
            Logistic.fit(surface_features, rows["good"].to_numpy()),
            toxicity_model,
            keywords,
        )

    def log_odds(self, docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return ``passthrough_cols``, the well-formedness ``log_odds`` and ``toxic_log_odds`` for each row."""

        def score_batch(texts: list[bytes]) -> dict[str, np.ndarray]:
            return {
                "log_odds": self.form.log_odds(
                    [extract_surface_features(text) for text in texts]
                ),
                "toxic_log_odds": self.toxicity.log_odds(
                    [self.cues.features(text) for text in texts]
                ),
            }

        return map_text_batches(
            docs,
            passthrough_cols,
            score_batch,
            "log_odds double, toxic_log_odds double",
        )


def classify_quality(
    pages: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    max_toxicity: float = 0.5,
) -> DataFrame:
    """Return each row's ``id``, its ``quality`` and ``toxicity`` posteriors, and an ``accepted`` flag.

    ``pages`` has an ``id`` of any type, ``text``, ``host`` and ``path``. Rows without a path fall back to the host
    prior, and rows without a host to the corpus prior. ``text_quality``, ``host_prior`` and ``path_prior`` show how
    ``quality`` was derived. A row is accepted if its quality is at least ``threshold`` and its toxicity is at most
    ``max_toxicity``. Duplicate rows are all counted.
    """
    host = F.nullif(F.col("host"), F.lit(""))
    folder = F.when(
        host.isNotNull() & F.col("path").isNotNull(),
        F.xxhash64(host, top_level_folder("path")),
    )
    scored = model.log_odds(pages, "id", host.alias("host"), folder.alias("folder"))
    scored = apply_group_priors(
        scored, model.toxicity.base_log_odds, "toxic_log_odds"
    ).select("id", "host", "folder", "log_odds", F.col("quality").alias("toxicity"))
    is_accepted = (F.col("quality") >= threshold) & (F.col("toxicity") <= max_toxicity)
    return apply_group_priors(scored, model.form.base_log_odds).select(
        "id",
        "text_quality",
        "host_prior",
        "path_prior",
        "quality",
        "toxicity",
        is_accepted.alias("accepted"),
    )


def apply_group_priors(
    scored: DataFrame, base_log_odds: float, log_odds_col: str = "log_odds"
) -> DataFrame:
    """Combine any classifier's log odds in ``log_odds_col`` with the posteriors of each row's ``host`` and ``folder``.

    Adds ``text_quality``, ``host_prior``, ``path_prior`` and ``quality``. Each folder must belong to a single host.
    ``base_log_odds`` is the prior already included in the classifier's log odds.
    """
    score = F.col("text_quality")
    has_host = F.col("host").isNotNull()
    df, metrics = materialize_with_metrics(
        scored.withColumn("text_quality", _sigmoid(F.col(log_odds_col))),
        mean=F.avg(score),
        placed_n=F.count_if(has_host),
        placed_sum=F.sum(F.when(has_host, score)),
    )
    group_stats = df.where(has_host).groupBy("host", "folder")
    group_stats = materialize(
        group_stats.agg(
            F.count("*").alias("n"),
            F.sum(score).alias("sum"),
            F.sum(score * score).alias("squares"),
        )
    )
    host_stats = group_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "sum", "squares"))
    )
    folder_stats = group_stats.where(F.col("folder").isNotNull())
    parent_totals = folder_stats.groupBy("host").agg(
        F.sum("n").alias("parent_n"), F.sum("sum").alias("parent_sum")
    )
    corpus_totals = {
        "parent_n": F.lit(metrics["placed_n"] or 1),
        "parent_sum": F.lit(metrics["placed_sum"] or 0.0),
    }
    host_strength = estimate_prior_strength(host_stats.withColumns(corpus_totals))
    folder_strength = estimate_prior_strength(
        skew_join(folder_stats, parent_totals, "host")
    )

    df = lookup_join(
        df,
        host_stats.select("host", F.struct("n", "sum").alias("of_host")),
        "host",
        "left",
    )
    df = lookup_join(
        df,
        folder_stats.select("folder", F.struct("n", "sum").alias("of_folder")),
        "folder",
        "left",
    )
    host_prior = _smoothed_group_mean(
        F.col("of_host"), score, F.lit(metrics["mean"] or 0.0), host_strength
    )
    path_prior = _smoothed_group_mean(
        F.col("of_folder"), score, host_prior, folder_strength
    )
    quality = _sigmoid(_logit(path_prior) + F.col(log_odds_col) - base_log_odds)
    posteriors = {
        "host_prior": host_prior,
        "path_prior": path_prior,
        "quality": quality,
    }
    return df.withColumns(posteriors).drop("of_host", "of_folder")


def estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the pseudo-count of the parent mean as the ratio of within-group to between-group variance.

    Each row holds a group's ``n``, ``sum``, ``squares``, ``parent_n`` and ``parent_sum``. Both variances are
    method-of-moments estimates from an unbalanced one-way ANOVA.
    """
    n, mean = F.col("n"), F.col("sum") / F.col("n")
    sibling_fraction = 1 - n / F.col("parent_n")
    totals = group_stats.agg(
        F.sum(F.col("squares") - n * mean * mean).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        F.sum(n * F.pow(mean - F.col("parent_sum") / F.col("parent_n"), 2)).alias(
            "between"
        ),
        F.sum(sibling_fraction).alias("between_freedom"),
        F.sum(n * sibling_fraction).alias("leverage"),
    ).first()
    if not totals.within_freedom or not totals.leverage:
        return _DEFAULT_PRIOR
    within_var = totals.within / totals.within_freedom
    between_var = (
        totals.between - totals.between_freedom * within_var
    ) / totals.leverage
    return (
        min(max(within_var / between_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if between_var > 0
        else _STRONGEST_PRIOR
    )


def _sample_labelled_texts(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct texts with ``text_hash``, ``good`` and ``toxic`` in one scan of the corpus."""
    sort_key = F.xxhash64("doc_id").alias("order")
    doc_labels = labels.dropna("all", subset=["quality", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.avg("quality").alias("good"), (F.avg("toxic") > 0.5).alias("toxic")
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(doc_labels.orderBy(sort_key).limit(size)), "doc_id"
    )
    sample = materialize(
        sample.withColumns(
            {"text_hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()}
        )
    )
    first_rows = sample.groupBy("text_hash").agg(
        F.min(F.struct(sort_key, "row")).alias("first")
    )
    first_rows = (
        first_rows.orderBy("first.order", "text_hash").limit(size).select("first.row")
    )
    return sample.join(F.broadcast(materialize(first_rows)), "row", "left_semi")


def _smoothed_group_mean(
    stats: Column, row_score: Column, prior: Column, strength: float
) -> Column:
    return F.coalesce(
        (stats["sum"] - row_score + strength * prior) / (stats["n"] - 1 + strength),
        prior,
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _logit(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return F.log(clipped / (1 - clipped))
