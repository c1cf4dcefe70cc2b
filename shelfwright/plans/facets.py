"""Reports for the repository's search page: facet counts, stable pagination, and the availability matrix."""

from collections.abc import Mapping, Sequence
from itertools import product
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.values import file_size_or_zero, null_if_empty_string
from shelfwright.operators.documents import (
    REPOSITORY_SET_FIELDS,
    build_repository_documents,
)
from shelfwright.operators.flat import (
    get_live_releases_with_metadata,
    build_file_facts,
    extract_identifiers,
    get_participant_links,
)
from shelfwright.operators.joins import skew_join
from shelfwright.operators.ordering import number_rows, sequence_groups
from shelfwright.operators.releases import latest_release_subquery
from shelfwright.sources.staging import Staging, read_staging
from shelfwright.storage.scratch import materialize

SCALAR_FACETS = ("access", "platform", "data_category", "data_format", "data_type")
IDENTIFIER_FACETS = ("redcap_id", "dois")
FACETS = (*SCALAR_FACETS, *REPOSITORY_SET_FIELDS, "release_version")

DEFAULT_SELECTION = MappingProxyType(
    {
        "access": ("open",),
        "data_category": ("Imaging", "Transcriptomics"),
        "sex": ("Female",),
        "tissue_type": ("Acute Injury", "Chronic Disease"),
    }
)

SORT_ORDERS = {
    "by_participant": "participant_id_sort",
    "by_name": "file_name_sort",
    "by_platform": "platform_sort",
}

MATRIX_DIMENSIONS = ("experimental_strategy", "tissue_type", "access")
MISSING_VALUE_LABEL = "(none)"


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document count and total bytes per facet value, and rank the values within each facet.

    Label facets have low cardinality and are read from the documents. A document can have any number of study ids
    and DOIs, so those are kept as rows rather than collected into arrays.
    """
    staging = read_staging(spark, data_dir)
    label_facets = [facet for facet in FACETS if facet not in IDENTIFIER_FACETS]
    facts = materialize(build_file_facts(staging))
    documents = build_repository_documents(facts, latest_release_subquery(staging))
    documents = materialize(
        documents.select(
            "file_id", file_size_or_zero("file_size").alias("bytes"), *label_facets
        )
    )
    identifiers = (
        extract_identifiers(facts).toDF("file_id", *IDENTIFIER_FACETS).distinct()
    )
    facet_values = _explode_facet_values(
        documents, {facet: _facet_as_array(facet) for facet in label_facets}, "bytes"
    ).unionByName(
        skew_join(identifiers, documents.select("file_id", "bytes"), "file_id")
        .unpivot("bytes", list(IDENTIFIER_FACETS), "facet", "facet_value")
        .where(F.col("facet_value") != "")
    )
    counts = facet_values.groupBy("facet", "facet_value").agg(
        F.count("*").alias("n_documents"), F.sum("bytes").alias("total_bytes")
    )
    ranked = sequence_groups(
        materialize(counts), "facet", [F.desc("n_documents"), "facet_value"]
    )
    return ranked.select(*counts.columns, F.col("position").alias("value_rank"))


def facet_filtered_counts(
    spark: SparkSession,
    data_dir: str,
    selection: Mapping[str, Sequence[str]] = DEFAULT_SELECTION,
) -> DataFrame:
    """Compute disjunctive facet counts for a selection: each facet is counted with only the other facets' filters.

    This lets the facet panel show what selecting another value of a facet would add.
    """
    if not selection or not set(selection) <= set(FACETS):
        raise ValueError(
            f"select values of one or more of these facets: {', '.join(FACETS)}"
        )
    selected_values = {
        facet: F.lit(list(values)).cast("array<string>")
        for facet, values in selection.items()
    }
    fails_filter = {
        facet: (
            ~F.arrays_overlap(_facet_as_array(facet), values).eqNullSafe(True)
        ).cast("int")
        for facet, values in selected_values.items()
    }
    documents = _build_documents(read_staging(spark, data_dir)).withColumn(
        "n_failed", sum(fails_filter.values())
    )
    facet_arrays = {
        facet: F.when(F.col("n_failed") == fails_filter[facet], _facet_as_array(facet))
        for facet in selection
    }
    facet_selection = F.coalesce(
        *(
            F.when(F.col("facet") == facet, values)
            for facet, values in selected_values.items()
        )
    )
    return (
        _explode_facet_values(documents, facet_arrays)
        .groupBy("facet", "facet_value")
        .agg(F.count("*").alias("n_documents"))
        .withColumn("selected", F.array_contains(facet_selection, F.col("facet_value")))
    )


def repository_sorted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's position in the three sort orders, for stable pagination over the whole catalog.

    The keys of all three orders are stacked and numbered in a single distributed sort.
    """
    documents = materialize(
        _build_documents(read_staging(spark, data_dir)).select(
            "file_id", *SORT_ORDERS.values()
        )
    )
    sort_keys = documents.select(
        "file_id", F.posexplode(F.array(*SORT_ORDERS.values())).alias("order_no", "key")
    )
    numbered, n_keys = number_rows(
        sort_keys, ["order_no", F.asc_nulls_last("key"), "file_id"], "place"
    )
    position = F.col("place") - F.col("order_no").cast("long") * (
        n_keys // len(SORT_ORDERS)
    )
    return numbered.groupBy("file_id").agg(
        *(
            F.max(F.when(F.col("order_no") == i, position)).alias(name)
            for i, name in enumerate(SORT_ORDERS)
        )
    )


def data_availability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact participant and public file counts by strategy, tissue type and access, with all subtotals.

    A null dimension marks a subtotal over all its values. Participants or files with the same dimension combinations
    fall into the same cube cells, so they are pre-aggregated and only their counts are exploded into the subtotals.
    """
    staging = read_staging(spark, data_dir)
    file_dimensions = (
        get_live_releases_with_metadata(staging)
        .select("file_id", "experimental_strategy", "access")
        .distinct()
    )
    files = file_dimensions.join(
        staging.data_file.where(F.col("dl_file_id").isNotNull()), "file_id"
    )
    combination = F.array(
        *(
            F.coalesce(null_if_empty_string(name), F.lit(MISSING_VALUE_LABEL))
            for name in MATRIX_DIMENSIONS
        )
    )
    count_columns = {"n_participants": "person", "n_documents": "document"}
    pre_aggregated = (
        skew_join(get_participant_links(staging), files, "file_id")
        .selectExpr(
            "*",
            "stack(2, participant_id, NULL, NULL, dl_file_id) AS (person, document)",
        )
        .groupBy("document", "person")
        .agg(F.sort_array(F.collect_set(combination)).alias("combinations"))
        .groupBy("combinations")
        .agg(*(F.count(source).alias(name) for name, source in count_columns.items()))
    )
    cells = F.array_distinct(F.flatten(F.transform("combinations", _cube_cells)))
    empty_grand_total = spark.range(0, 1, numPartitions=1).select()
    return (
        pre_aggregated.select(F.inline(cells), *count_columns)
        .unionByName(empty_grand_total, allowMissingColumns=True)
        .groupBy(*MATRIX_DIMENSIONS)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
    )


def _cube_cells(combination: Column) -> Column:
    """Return the eight cube cells that a combination contributes to, with each dimension either kept or null."""
    dimension_options = [
        (combination[i].alias(name), F.lit(None).alias(name))
        for i, name in enumerate(MATRIX_DIMENSIONS)
    ]
    return F.array(*(F.struct(*cell) for cell in product(*dimension_options)))


def _build_documents(staging: Staging) -> DataFrame:
    """Build the repository documents. Column pruning skips any value sets that a report does not use."""
    return build_repository_documents(
        build_file_facts(staging), latest_release_subquery(staging)
    )


def _facet_as_array(facet: str) -> Column:
    return F.array(facet) if facet in SCALAR_FACETS else F.col(facet)


def _explode_facet_values(
    documents: DataFrame, facet_arrays: dict[str, Column], *keep_columns: str
) -> DataFrame:
    """Explode the facet arrays into one row per document, ``facet`` and non-null ``facet_value``."""
    facets = F.array(
        *(
            F.struct(F.lit(facet).alias("facet"), values.alias("held"))
            for facet, values in facet_arrays.items()
        )
    )
    exploded = documents.select(*keep_columns, F.inline(facets)).withColumn(
        "facet_value", F.explode("held")
    )
    return exploded.where(F.col("facet_value").isNotNull()).drop("held")
