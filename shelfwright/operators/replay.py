"""Compute the net changes of many index runs over the same staging tables, without executing each run.

Runs are ordered by the sequence column ``turn``. Each id gets the document from the last run that wrote
one, unless that run or a later one deletes it. The result is the upserts and deletes for a single merge.
An id that is deleted and later rewritten appears in both, so none of its previously stored values are kept.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.values import array_literal
from shelfwright.operators.changes import (
    change_set,
    get_deletable_sunsets,
    expand_deletes_by_release,
    resolve_sunset_to_delete,
)
from shelfwright.operators.documents import build_search_documents
from shelfwright.operators.flat import build_file_facts
from shelfwright.operators.joins import skew_join
from shelfwright.operators.requests import route_requests
from shelfwright.operators.scoping import (
    FULL_SCOPE,
    filter_by_public_ids,
    filter_by_release,
)
from shelfwright.operators.screening import split_by_bloom_filter
from shelfwright.schemas import VERSION
from shelfwright.sources.staging import Staging
from shelfwright.storage.scratch import materialize, materialize_with_metrics

MergeInputs = tuple[DataFrame, DataFrame]


def compute_net_release_changes(
    sunsets: DataFrame,
    versions: list[Decimal],
    published: Staging,
    releases_per_step: int,
) -> MergeInputs:
    """Compute the net changes of running ``versions`` in ascending order, as one merge per 0-based ``step``.

    ``sunsets`` is the output of ``get_deletable_sunsets`` for the whole catalog, and ``published`` is filtered
    to the live rows of these releases.
    """

    def assign_steps(df: DataFrame, version_col: str) -> DataFrame:
        position = (
            F.array_position(array_literal(versions, VERSION), F.col(version_col)) - 1
        )
        return df.withColumns(
            {"turn": F.col(version_col), "step": F.floor(position / releases_per_step)}
        )

    deletes = assign_steps(
        expand_deletes_by_release(sunsets, versions), "release_version"
    )

    def select_latest_per_step(releases: DataFrame) -> DataFrame:
        latest_releases, _ = _resolve_latest_actions(
            assign_steps(releases, "source_release"), deletes, ["step", "file_id"]
        )
        return latest_releases.select(*releases.columns)

    # Resolve each file's runs before building documents, so conflicts remain only for shared public ids.
    facts = build_file_facts(
        published,
        per_release=True,
        mark_sole=True,
        choose_releases=select_latest_per_step,
    )
    conflict_free = assign_steps(
        build_search_documents(facts.where("is_sole")), "source_release"
    )
    conflict_candidates = assign_steps(
        build_search_documents(facts.where("NOT is_sole")), "source_release"
    )
    resolved, net_deletes = _resolve_latest_actions(
        conflict_candidates,
        deletes.withColumnRenamed("dl_file_id", "doc_id"),
        ["step", "doc_id"],
    )
    return conflict_free.union(resolved.select(*conflict_free.columns)), net_deletes


def compute_net_request_changes(staging: Staging, requests: DataFrame) -> MergeInputs:
    """Compute the net changes of the accepted requests in arrival order, keeping only the latest of any duplicates."""
    route = F.col("route")
    latest_requests, metrics = materialize_with_metrics(
        route_requests(requests)
        .where(F.col("status") == "ok")
        .groupBy("route", "argument")
        .agg(F.max(F.array(F.unix_micros("received_at"), "request_id")).alias("turn")),
        last_full_run=F.max(F.when(route == "all", F.col("turn"))),
    )
    last_full_run = metrics["last_full_run"]
    file_requests = latest_requests.where(route == "file")
    full_documents, full_deletes = _replay_full_and_file_runs(
        staging, file_requests, last_full_run
    )
    release_documents, deletes = _replay_release_runs(
        staging, latest_requests.where(route == "release"), last_full_run
    )
    release_documents = materialize(release_documents)
    deletes = materialize(
        _with_replay_order(full_deletes, file_requests, last_full_run).unionByName(
            deletes
        )
    )

    # A document that no release run writes and no run deletes is kept regardless of run order, so it needs no shuffle.
    conflict_ids = release_documents.select("doc_id").union(deletes.select("doc_id"))
    conflict_free, conflict_candidates = split_by_bloom_filter(
        full_documents, conflict_ids, ["doc_id"]
    )
    resolved, deletes = _resolve_latest_actions(
        _with_replay_order(
            conflict_candidates, file_requests, last_full_run
        ).unionByName(release_documents),
        deletes,
    )
    return conflict_free.union(resolved.select(*conflict_free.columns)), deletes


def _replay_full_and_file_runs(
    staging: Staging, file_requests: DataFrame, last_full_run: list[int] | None
) -> MergeInputs:
    """Replay full and single-file runs together, since both have the same effect on any given id."""
    scoped_staging = (
        staging
        if last_full_run
        else filter_by_public_ids(
            staging, file_requests.selectExpr("argument AS dl_file_id")
        )
    )
    changes = change_set(
        scoped_staging,
        FULL_SCOPE,
        resolve_sunset_to_delete(staging, FULL_SCOPE),
        mark_sole=True,
    )
    return changes.updates, changes.deletes.distinct()


def _with_replay_order(
    actions: DataFrame, file_requests: DataFrame, last_full_run: list[int] | None
) -> DataFrame:
    requested_ids = file_requests.selectExpr("argument AS doc_id", "turn")
    replay_order = F.greatest("turn", F.lit(last_full_run).cast("array<bigint>"))
    return actions.join(requested_ids, "doc_id", "left").withColumn(
        "turn", replay_order
    )


def _replay_release_runs(
    staging: Staging, release_requests: DataFrame, last_full_run: list[int] | None
) -> MergeInputs:
    """Replay release runs. A later full run overwrites a release run's documents, so only its deletes still apply."""
    requested_version = F.col("argument").try_cast("decimal(38,30)")
    is_overwritten = (
        F.col("turn") < F.lit(last_full_run) if last_full_run else F.lit(False)
    )
    upsert_runs = (
        release_requests.where(
            (requested_version.try_cast(VERSION) == requested_version) & ~is_overwritten
        )
        .groupBy(requested_version.try_cast(VERSION).alias("source_release"))
        .agg(F.max("turn").alias("turn"))
    )
    # Safe to collect: the five-digit version type bounds the list size.
    versions = [row.source_release for row in upsert_runs.collect()]
    published = filter_by_release(staging, F.col("release_version").isin(versions))
    documents = build_search_documents(build_file_facts(published, per_release=True))

    sunset_version = (
        F.round(requested_version).try_cast(VERSION).alias("release_sunset_version")
    )
    delete_runs = release_requests.groupBy(sunset_version).agg(
        F.max("turn").alias("turn")
    )
    deletes = skew_join(
        get_deletable_sunsets(staging), delete_runs, "release_sunset_version"
    )
    return (
        skew_join(documents, upsert_runs, "source_release").drop("source_release"),
        deletes.selectExpr("dl_file_id AS doc_id", "turn"),
    )


def _resolve_latest_actions(
    documents: DataFrame, deletes: DataFrame, key_cols: Sequence[str] = ("doc_id",)
) -> MergeInputs:
    recency_rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc("turn"))
    )
    latest_upserts = documents.withColumn("age", recency_rank).where(F.col("age") == 1)
    latest_deletes = deletes.groupBy(*key_cols).agg(F.max("turn").alias("deleted_in"))
    is_retained = F.col("deleted_in").isNull() | (F.col("turn") > F.col("deleted_in"))
    return (
        latest_upserts.join(latest_deletes, list(key_cols), "left").where(is_retained),
        latest_deletes,
    )
