"""Filter the catalog to the scope of a run, by public id or by release."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.versions import (
    is_live_as_of,
    is_live,
    parse_optional_version,
    version_equals,
)
from shelfwright.operators.joins import (
    MAX_LISTED_KEYS,
    build_key_pushdown_filter,
    skew_join,
)
from shelfwright.operators.screening import split_by_bloom_filter
from shelfwright.schemas import VERSION
from shelfwright.sources.staging import Staging
from shelfwright.storage.scratch import materialize, materialize_with_metrics

# Maximum number of file keys (8 bytes each) to broadcast when filtering the other tables.
MAX_BROADCAST_FILES = 1_000_000

_TABLES_BY_FILE = ("data_file", "file_participant", "doi_files", "ar_file_info")


@dataclass(frozen=True)
class Scope:
    """The scope of a run: the full catalog, specific public ids, or a single release version."""

    public_ids: tuple[str, ...] | None = None
    version: Decimal | None = None

    @classmethod
    def parse(
        cls, public_ids: str | Sequence[str] | None = None, version: str | None = None
    ) -> Scope:
        """Parse caller arguments into a scope. Ids may contain any character; an invalid version raises."""
        ids = [public_ids] if isinstance(public_ids, str) else public_ids
        return cls(None if ids is None else tuple(ids), parse_optional_version(version))

    def narrow(self, staging: Staging) -> Staging:
        """Filter the catalog to the rows that the run builds its documents from.

        Public ids take precedence over a version: a requested file's document always includes all its live rows.
        """
        if self.public_ids is not None:
            files = staging.data_file.where(F.col("dl_file_id").isin(*self.public_ids))
            return _restrict_catalog(staging, "data_file", files)
        if self.version is not None:
            return filter_by_release(
                staging, version_equals("release_version", self.version)
            )
        return staging


FULL_SCOPE = Scope()


def filter_by_release(staging: Staging, condition: Column) -> Staging:
    """Filter the catalog to the live release rows that match ``condition``."""
    return _restrict_catalog(
        staging, "ar_file_info", staging.ar_file_info.where(is_live() & condition)
    )


def snapshot_as_of(staging: Staging, version: Decimal) -> Staging:
    """Return a catalog snapshot whose live release rows are exactly those in effect at ``version``."""
    live_releases = staging.ar_file_info.where(is_live_as_of(version))
    null_version = F.lit(None).cast(VERSION)
    return staging.replacing(
        ar_file_info=live_releases.withColumn("release_sunset_version", null_version)
    )


def filter_by_public_ids(staging: Staging, ids: DataFrame) -> Staging:
    """Filter the catalog to all versions of the files whose ``dl_file_id`` is in ``ids``, which must be distinct."""
    files = staging.data_file
    id_filter = build_key_pushdown_filter(ids, "dl_file_id")
    matched_files = (
        skew_join(files, ids, "dl_file_id", "left_semi")
        if id_filter is None
        else files.where(id_filter)
    )
    return _restrict_catalog(staging, "data_file", matched_files)


def lookup_public_ids(staging: Staging, df: DataFrame) -> DataFrame:
    """Return the distinct public ids for the ``file_id`` values in ``df``.

    The result is materialized so that Spark knows its size and can use a broadcast join when it is small.
    """
    files = staging.data_file.join(
        df.select("file_id").distinct(), "file_id", "left_semi"
    )
    return materialize(files.select("dl_file_id").dropna().distinct())


def _restrict_catalog(staging: Staging, table_name: str, df: DataFrame) -> Staging:
    """Replace one table with ``df`` and prune unrelated files from the other tables where that is cheap.

    Small key sets are pushed down to the scans, and medium ones are broadcast. Large ones use a Bloom filter,
    whose few false positives are removed by downstream joins.
    """
    df, metrics = materialize_with_metrics(
        df, count=F.count("*"), low=F.min("file_id"), high=F.max("file_id")
    )
    key_filter = (
        build_key_pushdown_filter(df, "file_id")
        if metrics["count"] <= MAX_LISTED_KEYS
        else None
    )
    predicate = (
        F.col("file_id").between(metrics["low"], metrics["high"])
        if key_filter is None
        else key_filter
    )
    pruned_tables = {
        name: staging.table(name).where(predicate)
        for name in _TABLES_BY_FILE
        if name != table_name
    }
    if key_filter is None and metrics["count"] <= MAX_BROADCAST_FILES:
        keys = F.broadcast(df.select("file_id"))
        pruned_tables = {
            name: table.join(keys, "file_id", "left_semi")
            for name, table in pruned_tables.items()
        }
    elif key_filter is None:
        pruned_tables = {
            name: split_by_bloom_filter(table, df, ["file_id"])[1]
            for name, table in pruned_tables.items()
        }
    return staging.replacing(**pruned_tables, **{table_name: df})
