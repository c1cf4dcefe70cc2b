"""A Parquet table with atomic overwrite, append and merge.

Plain Spark can neither merge into a Parquet folder nor overwrite one safely. Jobs use only the methods here,
so this is the only class to replace on a cluster that has a transactional table format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from shelfwright.operators.joins import build_key_pushdown_filter
from shelfwright.operators.merging import conform_to_schema, create_empty_df, merge_rows
from shelfwright.operators.screening import (
    key_hash,
    split_by_bloom_filter,
    split_by_key_hashes,
    bloom_anti_join,
)
from shelfwright.schemas import with_fields
from shelfwright.storage.files import SharedPath
from shelfwright.storage.scratch import scratch_folder
from shelfwright.storage.versions import Version, VersionedFolder

# Compact a table once it has this many folders, to bound read amplification.
MAX_FOLDERS = 16

# Changes above this size are too large to broadcast, so rows are prefiltered by key before the join.
MAX_UNSCREENED_BYTES = 8 * 2**20

_ROWS, _CHANGES = "rows", "changes"

Check = Callable[[DataFrame], None]


class StoredTable:
    """A table in a ``VersionedFolder``. ``key`` is its unique, non-null primary key, required for merges.

    With ``copy_of``, the table starts as a copy of that Parquet table, which is never modified. The copy
    is deferred until the first write, so that updating every row does not write the data twice.

    Every write method accepts notes: metadata that is committed atomically with the data and persists until
    overwritten. Jobs use notes to track their progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        copy_of: str | None = None,
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.path = self.versions.path
        self._key = list(key)
        self._copy_of = copy_of

    @property
    def key(self) -> list[str]:
        """The primary key columns. They are stored with the table, so readers need not specify them."""
        return self._key or self.notes.get("key", [])

    def current(self) -> Version:
        """Return the latest committed version."""
        return self.versions.current()

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata of the current version."""
        return self.current().notes

    def exists(self) -> bool:
        """Return whether the table is readable: created and not dropped, or backed by a ``copy_of`` source."""
        current = self.current()
        return "schema" in current.notes or self._awaits_copy(current)

    def is_unwritten(self) -> bool:
        """Return whether no data has been written since the table was created."""
        return not self.current().folders

    def read(
        self, version: Version | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect the result.

        ``matching`` contains some or all key columns and filters the result like a semi join. If it is
        small, its keys are pushed down to the scan, which skips most files because they are sorted by key.
        """
        version = version or self.current()
        apply_filter = self._selection(matching)
        if self._awaits_copy(version):
            return apply_filter(self._original)
        base_df = apply_filter(
            self._read_folders(
                _get_folders_by_kind(version, _ROWS), self._schema(version)
            )
        )
        if not _get_folders_by_kind(version, _CHANGES):
            return base_df
        changes = apply_filter(self._changes(version))
        use_prefilter = matching is None and self._are_large(
            _get_folders_by_kind(version, _CHANGES)
        )
        return self._overlay(base_df, changes, changes, use_prefilter)

    def create(self, schema: StructType, **notes: Any) -> StoredTable:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists():
            self._publish(
                self.current(), {}, schema=schema.toNullable().jsonValue(), **notes
            )
        return self

    def drop(self) -> None:
        """Drop the table. Its data folders become unreferenced but are not deleted."""
        self.versions.publish(self.current(), {})

    def annotate(self, **notes: Any) -> None:
        """Commit metadata without changing the rows."""
        current = self._with_own_files()
        self._publish(current, current.folders, **notes)

    def replace(self, df: DataFrame, check: Check | None = None, **notes: Any) -> None:
        """Overwrite the data and schema. ``check`` validates the written rows and may raise to abort the commit."""
        self._replace(self.current(), df, check, **notes)

    def compact(self) -> None:
        """Rewrite the table as one folder."""
        current = self.current()
        self._replace(current, self.read(current))

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows without checking keys. The table must have no uncompacted merge changes."""
        current = self._with_own_files()
        if _get_folders_by_kind(current, _CHANGES):
            raise ValueError(f"compact {self.path} before appending to it")
        self._add_folder(
            current, _ROWS, conform_to_schema(df, self._schema(current)), notes
        )

    def merge(
        self,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        rewrite: bool = False,
        **notes: Any,
    ) -> None:
        """Delete the keys in ``deletes``, then upsert. Columns missing from ``upserts`` keep their values.

        The default is merge-on-read, which writes only the changed rows. ``rewrite`` writes
        the whole table instead, which is cheaper when most rows change.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to merge by")
        current = self.current()
        if rewrite or not (current.folders or self._awaits_copy(current)):
            self._replace(
                current,
                merge_rows(self.read(current), self.key, upserts, deletes),
                **notes,
            )
            return
        schema = self._schema(current)
        missing_columns = [
            name
            for name in schema.names
            if upserts is not None and name not in upserts.columns
        ]
        changes = self._as_changes(schema, upserts, deletes).withColumn(
            "_version", F.lit(current.number + 1)
        )
        use_prefilter = False
        if missing_columns or self._awaits_copy(current):
            # Materialize the changes before joining: if they are known to be small, the join avoids a shuffle.
            folder = scratch_folder(self.spark)
            changes.write.parquet(folder, compression=self._codec())
            changes = self._read_folders([folder], changes.schema)
            use_prefilter = self._are_large([folder])
        filled_df = (
            self._with_stored_values(current, changes, missing_columns, use_prefilter)
            if missing_columns
            else changes
        )
        if self._awaits_copy(current):
            self._replace(
                current,
                self._overlay(self._original, filled_df, changes, use_prefilter),
                **notes,
            )
        else:
            self._add_folder(current, _CHANGES, filled_df, notes)

    def temporary(self) -> StoredTable:
        """Return a temporary table under this table's data folder, so its files can be promoted in place."""
        return StoredTable(self.spark, self.versions.new_folder(), self.key)

    def take_over(self, temp_table: StoredTable, replacing: Version) -> None:
        """Promote a table created by ``temporary`` to the next version, provided ``replacing`` is still current."""
        source = temp_table.current()
        self._publish(replacing, source.folders, **source.notes)

    @cached_property
    def _original(self) -> DataFrame:
        return self.spark.read.parquet(self._copy_of)

    def _awaits_copy(self, version: Version) -> bool:
        return version.number == 0 and self._copy_of is not None

    def _with_own_files(self) -> Version:
        if self._awaits_copy(self.current()):
            self.compact()
        return self.current()

    def _schema(self, version: Version) -> StructType:
        if self._awaits_copy(version):
            return self._original.schema
        if "schema" not in version.notes:
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(version.notes["schema"])

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def _selection(
        self, matching: DataFrame | None
    ) -> Callable[[DataFrame], DataFrame]:
        if matching is None:
            return lambda df: df
        join_keys = [name for name in self.key if name in matching.columns]
        pushdown_filter = build_key_pushdown_filter(matching, join_keys[0])
        if pushdown_filter is not None and len(join_keys) == 1:
            return lambda df: df.where(pushdown_filter)
        scan_filter = F.lit(True) if pushdown_filter is None else pushdown_filter
        return (
            lambda df: df.where(scan_filter)
            .join(matching, join_keys, "left_semi")
            .select(*df.columns)
        )

    def _changes(self, version: Version) -> DataFrame:
        schema = with_fields(
            self._schema(version), _deleted=BooleanType(), _version=IntegerType()
        )
        return self._read_folders(_get_folders_by_kind(version, _CHANGES), schema)

    def _as_changes(
        self, schema: StructType, upserts: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        changes = []
        if deletes is not None:
            changes.append(
                conform_to_schema(
                    deletes.select(*self.key).distinct(), schema
                ).withColumn("_deleted", F.lit(True))
            )
        if upserts is not None:
            changes.append(
                conform_to_schema(upserts, schema).withColumn("_deleted", F.lit(False))
            )
        return reduce(DataFrame.union, changes)

    def _are_large(self, folders: list[str]) -> bool:
        return (
            sum(SharedPath(self.spark, folder).size() for folder in folders)
            > MAX_UNSCREENED_BYTES
        )

    def _with_stored_values(
        self,
        current: Version,
        changes: DataFrame,
        columns: list[str],
        use_prefilter: bool,
    ) -> DataFrame:
        """Fill ``columns`` from the existing rows, except for rows that the same merge deletes first."""

        def fill_columns(df: DataFrame, existing_df: DataFrame) -> DataFrame:
            retained_df = existing_df.select(*self.key, *columns).join(
                changes.where("_deleted"), self.key, "left_anti"
            )
            return (
                df.drop(*columns)
                .join(retained_df, self.key, "left")
                .select(*changes.columns)
            )

        if not use_prefilter:
            return fill_columns(changes, self.read(current, matching=changes))
        populated_df = self.read(current).where(
            reduce(or_, (F.col(name).isNotNull() for name in columns))
        )
        unmatched_df, candidates_df = split_by_bloom_filter(
            changes, populated_df, self.key
        )
        return unmatched_df.union(
            self._newest(fill_columns(candidates_df, populated_df))
        )

    def _overlay(
        self,
        base_df: DataFrame,
        changes: DataFrame,
        changed_keys: DataFrame,
        use_prefilter: bool,
    ) -> DataFrame:
        if use_prefilter:
            unchanged_df = bloom_anti_join(base_df, changed_keys, self.key)
            conflict_free_df, conflicting_df = split_by_key_hashes(
                changes, self._contested(changed_keys), self.key
            )
            latest_df = conflict_free_df.union(self._newest(conflicting_df))
        else:
            unchanged_df = base_df.join(changed_keys, self.key, "left_anti")
            latest_df = self._newest(changes)
        return unchanged_df.select(*base_df.columns).union(
            latest_df.where(~F.col("_deleted")).select(*base_df.columns)
        )

    def _contested(self, changes: DataFrame) -> DataFrame:
        """Return the hashes of keys that were upserted more than once, or deleted after an upsert."""
        upsert_version = F.when(~F.col("_deleted"), F.col("_version"))
        has_conflict = (F.count(upsert_version) > 1) | (
            F.max(upsert_version) < F.max("_version")
        )
        return (
            changes.groupBy(key_hash(self.key))
            .agg(has_conflict.alias("contested"))
            .where("contested")
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"), "_deleted")
        )
        return (
            changes.withColumn("_age", recency_rank)
            .where(F.col("_age") == 1)
            .drop("_age")
        )

    def _replace(
        self, current: Version, df: DataFrame, check: Check | None = None, **notes: Any
    ) -> None:
        folder = self._write(df)
        if check:
            check(self._read_folders([folder], df.schema))
        self._publish(
            current, {_ROWS: folder}, schema=df.schema.toNullable().jsonValue(), **notes
        )

    def _add_folder(
        self, current: Version, kind: str, df: DataFrame, notes: dict[str, Any]
    ) -> None:
        folders = current.folders | {f"{kind}-{current.number + 1}": self._write(df)}
        self._publish(current, folders, **notes)
        if len(folders) >= MAX_FOLDERS:
            self._combine_folders(kind)

    def _combine_folders(self, kind: str) -> None:
        """Compact the delta folders, or the whole table if they are of mixed kinds or together exceed the base."""
        current = self.current()
        (base_name, base_folder), *deltas = current.folders.items()
        same_kind = all(name.startswith(kind) for name, _ in deltas)
        base_size, *delta_sizes = (
            SharedPath(self.spark, folder).size() for folder in current.folders.values()
        )
        if not same_kind or base_size < sum(delta_sizes):
            self.compact()
            return
        if kind == _CHANGES:
            compacted_df = self._newest(self._changes(current))
        else:
            compacted_df = self._read_folders(
                [folder for _, folder in deltas], self._schema(current)
            )
        self._publish(
            current,
            {
                base_name: base_folder,
                f"{kind}-{current.number + 1}": self._write(compacted_df),
            },
        )

    def _write(self, df: DataFrame) -> str:
        folder = self.versions.new_folder()
        (df.sortWithinPartitions(*self.key) if self.key else df).write.parquet(
            folder, compression=self._codec()
        )
        return folder

    def _codec(self) -> str:
        """Return the configured codec, or zstd: rows are mostly hex IDs, which Spark's default compresses poorly."""
        return (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )

    def _publish(self, current: Version, folders: dict[str, str], **notes: Any) -> None:
        self.versions.publish(
            current, folders, **current.notes | notes | {"key": self.key}
        )


def _get_folders_by_kind(version: Version, kind: str) -> list[str]:
    return [folder for name, folder in version.folders.items() if name.startswith(kind)]
