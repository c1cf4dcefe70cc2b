"""A container for the catalog's seven staging tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfwright.schemas import STAGING_SCHEMAS
from shelfwright.sources.tables import read_table


class Staging:
    """The staging tables as attributes. ``loader`` lazily loads each table by name on first access.

    For tables in a metastore: ``Staging(lambda name: spark.table(f"catalog.{name}"))``.
    """

    data_file: DataFrame
    file_participant: DataFrame
    participant: DataFrame
    doi_files: DataFrame
    doi: DataFrame
    ar_file_info: DataFrame
    metadata_type: DataFrame

    def __init__(self, loader: Callable[[str], DataFrame]):
        self.table = cache(loader)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in STAGING_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replacing(self, **overrides: DataFrame) -> Staging:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Staging(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )


def read_staging(spark: SparkSession, data_dir: str) -> Staging:
    """Read the staging tables from a data folder with their declared schemas."""
    return Staging(lambda name: read_table(spark, data_dir, name))
