"""Mix sources to target weights using Pareto order sampling.

A source with a sampling rate of 2.3 contributes two full copies of every document, plus a fixed-size sample for the
remaining 0.3. Each document gets an inclusion probability p and a uniform value u derived from a hash of its id and
text, and is ranked by the odds of u divided by the odds of p. The lowest ranks are selected.

The sample size is fixed in the same unit as the targets, so each source is within half a document of its target.
When every document has size 1, this is the classical design with a fixed number of draws.

Null is treated as a regular source, and sources without a weight are excluded. Documents of size 0 are never
selected. Rows with the same id and text are all counted and are sampled together. The result does not depend on
partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.rows import lookup_join
from shelfwright.llm.text import word_count
from shelfwright.operators.ordering import number_rows, with_running_offset
from shelfwright.storage.scratch import materialize, materialize_with_metrics

# Document size at which the default preference is 0.5, so very short documents are sampled less often.
_HALF_PREFERENCE_SIZE = 100


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    numbered_sources, _ = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return numbered_sources.select(
        "source",
        weights[((F.col("number") - 1) % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


@dataclass(frozen=True, eq=False)
class SourceMixer:
    """Resamples documents by ``source`` according to a table of ``source`` and ``weight``.

    A budget of ``share`` times the corpus size is allocated to the sources by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed to the other sources by weight.
    ``size`` defaults to the word count. ``preference``, from 0 to 1, biases the inclusion probabilities within a
    source; a quality score works well here.
    """

    share: float = 1.0
    max_repeats: int = 3
    size: Column | None = None
    preference: Column | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "the share cannot be negative, and a document must be allowed once"
            )

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, its ``copies`` and the total size ``taken``."""
        doc_stats = materialize(self._measured(docs, F.col("doc_id")))
        return self._with_copies(doc_stats, self._design(doc_stats, weights)).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            "stratum.source",
        )

    def mix(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the mixed corpus with one row per copy, numbered from 1 in ``copy`` (overwritten if it exists)."""
        sampling_design = self._design(materialize(self._measured(docs)), weights)
        rows = self._with_copies(
            self._measured(docs, F.struct("*").alias("row")), sampling_design
        )
        copy_numbers = F.when(
            F.col("copies") > 0, F.sequence(F.lit(1).cast("long"), "copies")
        )
        replicated_rows = rows.select("row", F.explode(copy_numbers).alias("copy"))
        return replicated_rows.select(
            F.col("row").withField("copy", F.col("copy")).alias("row")
        ).select("row.*")

    def _measured(self, docs: DataFrame, *passthrough_columns: Column) -> DataFrame:
        size = (
            word_count("text")
            if self.size is None
            else F.greatest(self.size.cast("long"), F.lit(0))
        )
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "doc_id", "text"), 12)
            + 0.5
        ) / 2**52
        columns = [
            *passthrough_columns,
            F.struct("source").alias("stratum"),
            size.alias("size"),
            uniform_draw.alias("draw"),
        ]
        if self.preference is None:
            return docs.select(*columns).withColumn(
                "liking", F.col("size") / (F.col("size") + _HALF_PREFERENCE_SIZE)
            )
        return docs.select(
            *columns,
            F.least(F.greatest(self.preference, F.lit(0.0)), F.lit(1.0)).alias("liking")
        )

    def _design(self, doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's target size, sampling ``rate`` and rank cutoff."""
        source_sizes = doc_stats.groupBy("stratum").agg(
            F.sum("size").alias("source_size"),
            # Sum as decimal so the result is order-independent and ranks are reproducible across runs.
            F.sum((F.col("size") * F.col("liking")).cast("decimal(28,9)"))
            .cast("double")
            .alias("liked_size"),
        )
        source_weights = weights.groupBy(F.struct("source").alias("stratum")).agg(
            F.max("weight").alias("weight")
        )
        weighted_sources = source_sizes.join(
            source_weights, "stratum", "left"
        ).withColumn("weight", F.greatest("weight", F.lit(0.0)))
        rate = F.least(
            F.col("target") / F.greatest("source_size", F.lit(1)),
            F.lit(float(self.max_repeats)),
        )
        sources = self._with_targets(weighted_sources).withColumn("rate", rate)
        return sources.join(
            _compute_rank_cutoffs(lookup_join(doc_stats, sources, "stratum"), sources),
            "stratum",
            "left",
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Allocate targets by water-filling: raise the size per unit weight until no more sources reach their cap."""
        sources, metrics = materialize_with_metrics(
            sources, size=F.sum("source_size"), weight=F.sum("weight")
        )
        budget = self.share * (metrics["size"] or 0)
        cap = F.col("source_size") * self.max_repeats
        size_per_weight = budget / (metrics["weight"] or 1)
        prev_n_capped = 0
        while True:
            is_capped = F.col("weight") * size_per_weight > cap
            n_capped, capped_size, uncapped_weight = sources.agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, cap)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if n_capped <= prev_n_capped or not uncapped_weight:
                return sources.withColumn(
                    "target",
                    F.least(F.col("weight") * size_per_weight, cap.cast("double")),
                )
            size_per_weight = (budget - capped_size) / uncapped_weight
            prev_n_capped = n_capped

    @staticmethod
    def _with_copies(doc_stats: DataFrame, sampling_design: DataFrame) -> DataFrame:
        is_sampled = F.coalesce(_pareto_rank() <= F.col("cutoff"), F.lit(False))
        copies = F.when(
            F.col("size") > 0, F.floor("rate") + is_sampled.cast("long")
        ).otherwise(0)
        return lookup_join(doc_stats, sampling_design, "stratum").withColumn(
            "copies", copies
        )


def _pareto_rank() -> Column:
    """Return the odds of the uniform draw divided by the inclusion odds, or null if full copies meet the target.

    The preference adjustment keeps every probability strictly between 0 and 1, and their size-weighted mean equal
    to the fractional part of the source's rate.
    """
    fraction = F.col("rate") - F.floor("rate")
    mean_preference = F.try_divide("liked_size", "source_size")
    inclusion_prob = fraction + fraction * (1 - fraction) * (
        F.col("liking") - mean_preference
    )
    return F.try_divide(
        F.col("draw") * (1 - inclusion_prob), (1 - F.col("draw")) * inclusion_prob
    )


def _compute_rank_cutoffs(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the rank at which each source's cumulative size is closest to its sample size.

    One range-partitioned running total covers all sources, so a large source is spread over many tasks. A sentinel
    row at the end of each source subtracts its size, resetting the total to zero for the next source.
    """
    sample_size = F.col("target") - F.floor("rate") * F.col("source_size")
    rank_groups = rows.groupBy(
        "stratum", _pareto_rank().alias("rank"), sample_size.alias("sample_size")
    )
    sentinel_rows = sources.select(
        "stratum",
        F.lit(float("inf")).alias("rank"),
        (-F.col("source_size")).alias("size"),
    )
    increments = rank_groups.agg(F.sum("size").alias("size")).unionByName(
        sentinel_rows, allowMissingColumns=True
    )
    running_totals = with_running_offset(
        increments, ["stratum", "rank"], "size", "before"
    )
    sampled_ranks = running_totals.where(
        F.col("before") + F.col("size") / 2 < F.col("sample_size")
    )
    return sampled_ranks.groupBy("stratum").agg(F.max("rank").alias("cutoff"))
