"""Boilerplate removal: drop lines that appear on many distinct sites.

A line repeated within one site may be real content, whereas a line shared by many sites is typically a notice,
licence or menu. Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches are partially
aggregated before the shuffle, so very frequent lines do not cause skew. Exact counts are computed only for lines
whose estimate is within the error margin of the threshold. No UDFs are used.

Texts are split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace. Blank lines are
always kept to preserve layout. All documents with a null site are treated as one site.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.rows import lookup_join, row_key
from shelfwright.llm.text import evaluate_once
from shelfwright.storage.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6

_WHITESPACE = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites.

    Returns ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_removed`` for each row. Remaining lines are
    preserved byte for byte. A text that is all boilerplate becomes empty; a null text stays null and has no lines.
    Duplicate rows do not increase the site count and are cleaned identically.
    """
    split_lines = F.split("text", "\n")
    lines = docs.select(row_key(), F.xxhash64(site_col).alias("site"), "text")
    lines = lines.select(
        "key", "site", F.posexplode(split_lines).alias("place", "line")
    )
    trimmed_line = F.btrim("line", F.lit(_WHITESPACE))
    occurrences = materialize(
        lines.where(trimmed_line != "").withColumn("line", F.xxhash64(trimmed_line))
    )

    removals = lookup_join(
        occurrences,
        find_boilerplate_lines(occurrences, min_sites, sketch_bits),
        "line",
        "left_semi",
    )
    removals = removals.groupBy("key").agg(F.collect_set("place").alias("places"))

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "places"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: all_lines[index]), "\n"
        )

    return lookup_join(docs.select(row_key(), "text"), removals, "key", "left").select(
        "key.doc_id",
        F.when(F.col("places").isNull(), F.col("text"))
        .otherwise(evaluate_once(split_lines, rebuild_text))
        .alias("text"),
        F.coalesce(F.array_size(split_lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_removed"),
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line``, ``n_sites`` and ``is_exact`` for lines with at least ``min_sites`` distinct ``site`` values."""
    if min_sites < 2:
        raise ValueError("a line needs at least two sites to be shared")
    error_margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    sketches = occurrences.groupBy("line").agg(
        F.hll_sketch_agg("site", sketch_bits).alias("sites")
    )
    estimates = sketches.select("line", F.hll_sketch_estimate("sites").alias("n_sites"))
    estimates = materialize(
        estimates.where(F.col("n_sites") >= min_sites - error_margin)
    )

    is_above_margin = F.col("n_sites") > min_sites + error_margin
    borderline_lines = lookup_join(
        occurrences,
        estimates.where(~is_above_margin).select("line"),
        "line",
        "left_semi",
    )
    exact_counts = borderline_lines.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed_lines = exact_counts.where(F.col("n_sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return (
        estimates.where(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(confirmed_lines)
    )
