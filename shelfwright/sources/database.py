"""Read the staging tables from a relational database over parallel JDBC connections."""

from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfwright.errors import SchemaMismatchError
from shelfwright.functions.encoding import decode_or_fail
from shelfwright.operators.merging import conform_to_schema
from shelfwright.schemas import STAGING_SCHEMAS
from shelfwright.sources.staging import Staging


class _KeyRange(NamedTuple):
    n_rows: int
    low: int
    high: int


@dataclass(frozen=True)
class Database:
    """A JDBC source. ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC reader.

    ``table_names`` maps catalog table names to database table names where they differ.
    """

    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    table_names: dict[str, str] = field(default_factory=lambda: {"data_file": "file"})
    connections: int = 8

    def staging(self, spark: SparkSession) -> Staging:
        """Return the live tables. Each use queries the database again, so snapshot them before running jobs."""
        return Staging(lambda name: self.read(spark, name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table with its declared schema, range-partitioned on its first column. Decode binary to strings."""
        schema = STAGING_SCHEMAS[name]
        table = self.table_names.get(name, name)
        key = schema.names[0]
        predicates = _build_partition_predicates(key, self._cuts(spark, table, key))
        options = {"fetchsize": "10000"} | self.options
        df = spark.read.jdbc(self.url, table, predicates=predicates, properties=options)
        df = df.toDF(*(column.lower() for column in df.columns))
        if missing := [column for column in schema.names if column not in df.columns]:
            raise SchemaMismatchError(f"{table} lacks {', '.join(missing)}")
        return conform_to_schema(decode_or_fail(df.select(*schema.names)), schema)

    def _cuts(self, spark: SparkSession, table: str, key: str) -> list[int]:
        """Compute the partition boundaries that split the table across the connections.

        IDs are clustered with wide gaps, so equal-width ranges would leave most connections idle.
        Instead, bisect the range with the most rows until there are enough partitions.
        """

        def query_key_range(predicate: str) -> list[_KeyRange]:
            query = f"SELECT COUNT(*) AS n, MIN({key}) AS low, MAX({key}) AS high FROM {table} WHERE {predicate}"
            stats = (
                spark.read.format("jdbc")
                .load(url=self.url, query=query, **self.options)
                .first()
            )
            return [_KeyRange(*map(int, stats))] if stats[0] else []

        ranges = query_key_range(f"{key} IS NOT NULL")
        while len(ranges) < self.connections and (
            splittable := [r for r in ranges if r.low < r.high]
        ):
            ranges.remove(largest := max(splittable))
            midpoint = (largest.low + largest.high) // 2
            ranges += query_key_range(f"{key} BETWEEN {largest.low} AND {midpoint}")
            ranges += query_key_range(
                f"{key} BETWEEN {midpoint + 1} AND {largest.high}"
            )
        return sorted(key_range.low for key_range in ranges)[1:]


def _build_partition_predicates(key: str, boundaries: list[int]) -> list[str] | None:
    """Build predicates such that every row matches exactly one, including null keys and newly inserted rows."""
    if not boundaries:
        return None
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {boundaries[-1]}",
    ]
