"""The catalog's main join, in denormalised and factorised form.

A *flat row* combines a file with one of its participants, one of its DOI links (or none, if it has no
link) and one of its live release rows with that row's metadata. Duplicate links multiply the rows. Every
document is defined over the flat rows of a public id, sorted by ``ROW_ORDER``.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.versions import is_live
from shelfwright.operators.joins import skew_join
from shelfwright.operators.screening import key_hash, split_by_key_hashes
from shelfwright.schemas import FILE_FIELDS, METADATA_FIELDS, PARTICIPANT_FIELDS
from shelfwright.sources.staging import Staging
from shelfwright.storage.scratch import materialize

ROW_ORDER = (
    "file_id",
    "participant_id",
    "doi_id",
    "release_version",
    "metadata_type_id",
)

# The published columns of a flat row, in the order they appear in the dump.
FLAT_COLUMNS = (
    "dl_file_id",
    "redcap_id",
    "sample_type",
    "tissue_type",
    "age_binned",
    "sex",
    "doi",
    *METADATA_FIELDS,
    "file_name",
    "file_size",
    "protocol",
    "package_id",
    "tissue_source",
)

_LINK, _RELEASE, _CITATION = range(3)

DataFrameFilter = Callable[[DataFrame], DataFrame]


def get_participant_links(staging: Staging) -> DataFrame:
    """Join file-participant links to their participants, dropping links to unknown participants."""
    return staging.file_participant.join(staging.participant, "participant_id")


def get_doi_links(staging: Staging) -> DataFrame:
    """Return all DOI links. Null or orphaned links are kept with a null ``doi``."""
    return staging.doi_files.join(staging.doi, "doi_id", "left")


def get_live_releases_with_metadata(staging: Staging) -> DataFrame:
    """Join live release rows to their metadata, dropping rows with an unknown metadata type."""
    return staging.ar_file_info.where(is_live()).join(
        staging.metadata_type, "metadata_type_id"
    )


def denormalise_catalog(staging: Staging) -> DataFrame:
    """Join all seven tables into flat rows. The largest link table is joined last.

    The first two joins share a partitioning, so there is a shuffle between them only if a skewed file is split.
    """
    files = (
        get_live_releases_with_metadata(staging)
        .join(get_doi_links(staging), "file_id", "left")
        .join(staging.data_file, "file_id")
    )
    return skew_join(get_participant_links(staging), files, "file_id")


def build_file_facts(
    staging: Staging,
    per_release: bool = False,
    participant_fields: Sequence[str] = PARTICIPANT_FIELDS,
    mark_sole: bool = False,
    choose_releases: DataFrameFilter = lambda releases: releases,
    store_links: bool = True,
) -> DataFrame:
    """Build a factorised representation of the flat rows that avoids the join fan-out.

    A file with P participant links, D DOI links and R release rows has P * D * R flat rows but only
    P + D + R facts. Each fact has ``dl_file_id``, ``file_id``, ``n_rows`` (the number of flat rows that it
    appears in) and one of these structs:

    - ``participant``, where ``is_link``: a participant link and the participant's attributes;
    - ``release``, where ``is_release``: a release row with its metadata and file attributes. The minimum
      struct for a public id corresponds to its first flat row;
    - ``citation``: a DOI link. Release facts of a file without DOI links also have one, with a null DOI.

    Files without flat rows have no facts. Files without a public id keep only their release facts, which
    is enough to count their rows. With ``per_release``, facts are computed independently for each release of
    the file, identified by ``source_release``; ``choose_releases`` receives one row per ``file_id`` and
    ``source_release`` and returns the rows to keep. ``mark_sole`` adds ``is_sole``, which is true only if no
    other file has the same public id; see ``aggregate_facts``.

    The participant links, the largest table, are joined once and materialized with only ``participant_fields``.
    They are then read twice, to count them and to list them. With ``store_links=False`` they are read once, and
    each live file's links are counted in a single task. That suits search documents, which collect them into
    one row anyway.
    """
    links = get_participant_links(staging).select(
        "file_id", "participant_id", *participant_fields
    )
    # Participant attributes repeat on every link and only compress well in the shuffle when those rows are adjacent.
    links = (
        materialize(links)
        if store_links
        else links.sortWithinPartitions("participant_id")
    )
    counts = _count_rows_per_file(
        staging, links if store_links else None, per_release, choose_releases
    )
    facts = skew_join(_build_unweighted_facts(staging, links), counts, "file_id")
    if not store_links:
        facts = _with_link_counts(facts, per_release)
    if not mark_sole:
        return _build_weighted_facts(facts, staging.data_file, per_release)
    unique_id_facts, shared_id_facts = (
        _build_weighted_facts(facts, files, per_release)
        for files in _split_by_shared_public_id(staging)
    )
    return unique_id_facts.withColumn("is_sole", F.lit(True)).union(
        shared_id_facts.withColumn("is_sole", F.lit(False))
    )


def _build_weighted_facts(
    facts: DataFrame, files: DataFrame, per_release: bool
) -> DataFrame:
    """Join the facts to ``files`` and derive ``n_rows`` from the per-file counts."""
    # Join the wide file rows last to shuffle them once: both joins share a partitioning unless a skewed file is split.
    facts = facts.join(files, "file_id")
    is_link = F.col("kind") == _LINK
    is_release = F.col("kind") == _RELEASE
    if per_release:
        facts = facts.where(
            ~is_release | (F.col("release.release_version") == F.col("source_release"))
        )
    n_links = F.col("n_links")
    n_releases = F.col("n_releases")
    n_dois = F.greatest("n_dois", F.lit(1))
    n_rows = (
        F.when(is_link, n_releases * n_dois)
        .when(is_release, n_links * n_dois)
        .otherwise(n_links * n_releases)
    )
    placeholder_citation = F.when(
        is_release & (F.col("n_dois") == 0), F.struct(F.lit(None).alias("doi"))
    )
    return facts.where(is_release | F.col("dl_file_id").isNotNull()).select(
        *(["source_release"] if per_release else []),
        "dl_file_id",
        "file_id",
        n_rows.alias("n_rows"),
        is_link.alias("is_link"),
        is_release.alias("is_release"),
        "participant",
        F.when(is_release, F.struct("file_id", "release.*", *FILE_FIELDS)).alias(
            "release"
        ),
        F.coalesce(placeholder_citation, "citation").alias("citation"),
    )


def extract_identifiers(facts: DataFrame) -> DataFrame:
    """Return ``doc_id`` with either a ``study_id`` or a ``doi`` for every fact that has one."""
    identifiers = facts.selectExpr(
        "dl_file_id AS doc_id", "participant.redcap_id AS study_id", "citation.doi"
    )
    return identifiers.where(F.coalesce("study_id", "doi").isNotNull())


def _build_unweighted_facts(staging: Staging, links: DataFrame) -> DataFrame:
    """Union the participant, release and citation facts, tagged by ``kind``.

    Using a discriminator column instead of null checks on the structs lets Spark prune unused fields.
    """

    def to_facts(df: DataFrame, kind: int, struct_col: str, *fields: str) -> DataFrame:
        return df.select(
            "file_id", F.lit(kind).alias("kind"), F.struct(*fields).alias(struct_col)
        )

    release_fields = ("release_version", "metadata_type_id", *METADATA_FIELDS)
    participants = to_facts(links, _LINK, "participant", *links.drop("file_id").columns)
    releases = to_facts(
        get_live_releases_with_metadata(staging), _RELEASE, "release", *release_fields
    )
    citations = to_facts(get_doi_links(staging), _CITATION, "citation", "doi")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [participants, releases, citations],
    )


def _count_rows_per_file(
    staging: Staging,
    links: DataFrame | None,
    per_release: bool,
    choose_releases: DataFrameFilter,
) -> DataFrame:
    """Count the release rows, DOI links and, if given, participant ``links`` per ``file_id``.

    Files without release rows are dropped, as are files without participant links when ``links`` is given.
    """
    releases = get_live_releases_with_metadata(staging)
    count_sources = {} if links is None else {"n_links": links}
    count_sources["n_dois"] = staging.doi_files
    if links is None or not per_release:
        count_sources["n_releases"] = releases
    tagged = [
        df.select("file_id", F.lit(tag).alias("tag"))
        for tag, df in enumerate(count_sources.values())
    ]
    counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("file_id")
        .agg(
            *(
                F.count_if(F.col("tag") == tag).alias(name)
                for tag, name in enumerate(count_sources)
            )
        )
    )
    if per_release:
        by_release = releases.groupBy(
            "file_id", F.col("release_version").alias("source_release")
        )
        selected_releases = choose_releases(
            by_release.agg(F.count("*").alias("n_releases")).dropna()
        )
        counts = counts.drop("n_releases").join(selected_releases, "file_id")
    return counts.where(
        "n_releases > 0" if links is None else "n_links > 0 AND n_releases > 0"
    )


def _with_link_counts(facts: DataFrame, per_release: bool) -> DataFrame:
    """Add ``n_links`` and drop files without participant links. The facts are already partitioned by file."""
    file_window = Window.partitionBy(
        "file_id", *(["source_release"] if per_release else [])
    )
    return facts.withColumn(
        "n_links", F.count_if(F.col("kind") == _LINK).over(file_window)
    ).where("n_links > 0")


def _split_by_shared_public_id(staging: Staging) -> tuple[DataFrame, DataFrame]:
    """Split files, before any shuffle, into those that definitely do not share a public id and those that may."""
    key_cols = ["dl_file_id"]
    duplicate_hashes = (
        staging.data_file.dropna(subset=key_cols)
        .groupBy(key_hash(key_cols))
        .count()
        .where("count > 1")
    )
    return split_by_key_hashes(staging.data_file, duplicate_hashes, key_cols)
