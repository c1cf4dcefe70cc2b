"""Language identification by Bayesian fusion of a page's text, declared language and host name.

The posterior of a language is proportional to the product of

- the likelihood of the text under a naive Bayes model of letter trigrams,
- the likelihood ratio of the language declared in the markup, and
- the host's prior, smoothed hierarchically: host towards domain, domain towards TLD, and TLD towards the corpus.

The reliability of declared languages and TLDs is estimated from the corpus by summing the text-only predictions in
each group. The sums are leave-one-out, so a row cannot reinforce its own prediction. A long text therefore
overrides an incorrect declaration, while a very short text relies on the other pages in its groups.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.batches import (
    iter_byte_ngrams,
    split_batches,
    map_text_batches,
    matrix_to_list_array,
    segment_sums,
    text_bytes,
)
from shelfwright.llm.rows import anti_join, lookup_join
from shelfwright.llm.text import evaluate_once
from shelfwright.llm.web import host_suffix
from shelfwright.storage.scratch import materialize_with_metrics

# Class for texts with no letters or in none of the model's languages. Its trigram distribution is uniform.
UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5

# The language limit and the number of hash buckets bound the model size.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_N_BUCKETS = 2**_BUCKET_BITS

# Probability mass per language that is spread uniformly, to cover trigrams not seen in training.
_UNSEEN_SHARE = 0.02
# Pseudo-count, in documents, given to the parent distribution when smoothing a group.
_PRIOR_WEIGHT = 10.0
# A declared language or country-code TLD multiplies the prior odds of its language by this factor.
_HINT_ODDS = 20.0

# Primary language of each country-code TLD. Priors for other TLDs come from the corpus alone.
_TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}

# Lower-cases ASCII letters and maps every other ASCII character to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Hashed trigram model. ``log_ratios`` holds log-likelihood ratios against uniform, by language and bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame, label_col: str = "lang") -> "LanguageModel":
        """Train on the trigram counts of labelled texts. ``en-GB`` is treated as ``en``; blank labels are ignored."""
        labelled = docs.select(
            _primary_language_subtag(label_col).alias("language"), text_bytes()
        )
        labelled = labelled.where(F.col("language") != UNDETERMINED)
        distinct_languages = (
            labelled.select("language").distinct().limit(MAX_LANGUAGES + 1)
        )
        languages = tuple(sorted(row.language for row in distinct_languages.collect()))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"{label_col} names more than {MAX_LANGUAGES} languages")

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(languages), _N_BUCKETS + 1), dtype=np.int64)
            for chunk in split_batches(batches):
                texts_by_language = defaultdict(list)
                for language, text in zip(
                    chunk["language"].to_pylist(),
                    chunk["text"].to_pylist(),
                    strict=True,
                ):
                    texts_by_language[languages.index(language)].append(text)
                for language_index, texts in texts_by_language.items():
                    for buckets, _ in _iter_trigram_buckets(texts):
                        totals[language_index] += np.bincount(
                            buckets, minlength=_N_BUCKETS + 1
                        )
            nonzero_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": nonzero_indices, "n": totals.ravel()[nonzero_indices]}
            )

        cell_counts = (
            labelled.mapInArrow(count_trigrams, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(languages), _N_BUCKETS + 1), dtype=np.float32)
        np.put(counts, cell_counts["cell"].to_numpy(), cell_counts["n"].to_numpy())
        frequencies = counts[:, :-1] / counts[:, :-1].sum(axis=1, keepdims=True).clip(1)
        log_ratios = np.log(
            (1 - _UNSEEN_SHARE) * frequencies * _N_BUCKETS + _UNSEEN_SHARE
        )
        return cls(languages, np.pad(log_ratios, ((0, 0), (0, 1))))


def identify_languages(
    pages: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each row's ``id``, ``language``, ``confidence``, ``accepted`` and text-only ``text_language``.

    ``pages`` must have ``id`` (any type), ``text``, ``host`` and ``declared`` columns. A null host or declared
    language contributes no evidence. The result is ``und`` if the text is null or has no letters, or if the model
    has no languages. A row is accepted if its language is not ``und`` and its confidence is at least
    ``min_confidence``. Ties go to the language that sorts first, and duplicate rows are all counted.
    """
    classes = (*model.languages, UNDETERMINED)
    vote_sums = F.array(*(F.sum(F.col("vote")[i]) for i in range(len(classes))))
    scored_pages, metrics = materialize_with_metrics(
        _compute_text_likelihoods(pages, model), votes=vote_sums
    )
    smoothed_votes = np.array([vote or 0.0 for vote in metrics["votes"]]) + 1
    corpus_prior = F.lit((smoothed_votes / smoothed_votes.sum()).tolist())

    enriched_pages = scored_pages
    for group_col in ("declared", "suffix", "domain", "host"):
        group_votes = (
            scored_pages.where(F.col(group_col).isNotNull())
            .groupBy(group_col)
            .agg(vote_sums.alias(f"{group_col}_votes"))
        )
        enriched_pages = lookup_join(enriched_pages, group_votes, group_col, "left")

    class_labels = F.lit(list(classes))
    tld_languages = F.create_map(
        *(F.lit(code) for pair in _TLD_LANGUAGES.items() for code in pair)
    )
    prior = _apply_language_hint(
        corpus_prior, class_labels, F.try_element_at(tld_languages, "suffix")
    )
    for level in ("suffix", "domain", "host"):
        prior = _smoothed_group_prior(level, prior)
    markup_prior = _smoothed_group_prior(
        "declared", _apply_language_hint(corpus_prior, class_labels, F.col("declared"))
    )
    markup_ratio = F.zip_with(
        markup_prior, corpus_prior, lambda conditional, marginal: conditional / marginal
    )
    posterior = _normalise_weights(
        _elementwise_product(
            F.col("likelihood"), _elementwise_product(markup_ratio, prior)
        )
    )

    predictions = enriched_pages.withColumn("posterior", posterior).select(
        "id",
        _most_likely_language(class_labels, "posterior").alias("language"),
        F.array_max("posterior").alias("confidence"),
        _most_likely_language(class_labels, "likelihood").alias("text_language"),
    )
    return predictions.withColumn(
        "accepted",
        (F.col("language") != UNDETERMINED) & (F.col("confidence") >= min_confidence),
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    host: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows accepted by ``identify_languages``, unchanged. Duplicate rows are kept or dropped together."""
    host, declared = (F.lit(column).cast("string") for column in (host, declared))
    row_id = F.struct(
        "doc_id", F.xxhash64("text", host.isNull(), host, declared).alias("evidence")
    ).alias("id")
    pages = docs.select(row_id, "text", host.alias("host"), declared.alias("declared"))
    rejected = identify_languages(pages, model, min_confidence).where(
        ~F.col("accepted")
    )
    return anti_join(
        docs.select(row_id, F.struct("*").alias("row")), rejected, "id"
    ).select("row.*")


def _primary_language_subtag(tag_col: str) -> Column:
    return F.nullif(
        F.regexp_extract(F.lower(tag_col), r"^\s*([a-z]{2,8})(?![a-z])", 1), F.lit("")
    )


def _iter_trigram_buckets(
    texts: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all byte trigrams. Trigrams whose middle byte is not a letter share an extra bucket."""
    for trigrams, lengths in iter_byte_ngrams(
        [text.translate(_LETTER_TRANSLATION_TABLE) for text in texts], 3, b" "
    ):
        trigrams = trigrams.astype(np.uint32)
        buckets = (trigrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
        yield np.where(trigrams & 0xFF00 == 0x2000, _N_BUCKETS, buckets).astype(
            np.intp
        ), lengths


def _compute_text_likelihoods(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's grouping keys, normalised per-class ``likelihood``, and ``vote`` towards the group totals."""
    broadcast_ratios = pages.sparkSession.sparkContext.broadcast(model.log_ratios)

    def score_batch(texts: list[bytes]) -> dict[str, pa.Array]:
        scores = np.zeros((len(texts), len(broadcast_ratios.value) + 1))
        n_letters = np.zeros(len(texts))
        for buckets, lengths in _iter_trigram_buckets(texts):
            n_letters += segment_sums(buckets < _N_BUCKETS, lengths)
            for language_index, log_ratios in enumerate(broadcast_ratios.value):
                # Trigrams overlap, so divide by 3 to avoid counting each letter three times.
                scores[:, language_index] += (
                    segment_sums(log_ratios[buckets], lengths) / 3
                )
        scores[n_letters == 0, :-1] = -np.inf
        likelihood = np.exp(scores - scores.max(axis=1, keepdims=True))
        likelihood /= likelihood.sum(axis=1, keepdims=True)
        return {
            "likelihood": matrix_to_list_array(likelihood),
            "vote": matrix_to_list_array(likelihood * (n_letters > 0)[:, None]),
        }

    host = F.nullif(F.lower("host"), F.lit(""))
    passthrough_columns = [
        "id",
        _primary_language_subtag("declared").alias("declared"),
        host_suffix(host, 1).alias("suffix"),
        host_suffix(host, 2).alias("domain"),
        host.alias("host"),
    ]
    return map_text_batches(
        pages,
        passthrough_columns,
        score_batch,
        "likelihood array<double>, vote array<double>",
    )


def _smoothed_group_prior(group_col: str, parent_prior: Column) -> Column:
    """Return the group's leave-one-out language distribution, smoothed towards ``parent_prior``."""
    group_votes = F.coalesce(f"{group_col}_votes", "vote")
    other_votes = F.zip_with(
        group_votes,
        "vote",
        lambda total, own_vote: F.greatest(total - own_vote, F.lit(0)),
    )
    return _normalise_weights(
        F.zip_with(
            other_votes,
            parent_prior,
            lambda votes, prior: votes + _PRIOR_WEIGHT * prior,
        )
    )


def _apply_language_hint(prior: Column, class_labels: Column, hint: Column) -> Column:
    multipliers = F.transform(
        class_labels, lambda label: F.when(label == hint, _HINT_ODDS).otherwise(1)
    )
    return _normalise_weights(_elementwise_product(prior, multipliers))


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return evaluate_once(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return evaluate_once(weights, divide_by_sum)


def _most_likely_language(class_labels: Column, weights_col: str) -> Column:
    return F.element_at(
        class_labels,
        F.array_position(weights_col, F.array_max(weights_col)).cast("int"),
    )
