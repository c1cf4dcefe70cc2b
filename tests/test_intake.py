"""Tests for staging snapshots from files and JDBC, and for the link audit's quarantine table."""

from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwright.errors import VerificationError, SchemaMismatchError
from shelfwright.plans import intake, intake_sql
from shelfwright.schemas import STAGING_SCHEMAS
from shelfwright.sources.database import Database
from shelfwright.sources.tables import read_table
from shelfwright.storage.workspace import Workspace
from tests.support.catalogs import make_published_tables, read_rows
from tests.support.results import assert_same_rows, run_sql, sorted_tuples


def assert_snapshot_equals(spark, work_dir, expected_tables):
    snapshot_dir = Workspace(spark, work_dir).export(intake.SNAPSHOT).content()
    for name in STAGING_SCHEMAS:
        assert_same_rows(read_rows(snapshot_dir, name), expected_tables[name])


def test_snapshot_matches_source_tables(spark, messy, messy_dir, work_dir):
    intake.staging_snapshot(spark, messy_dir, work_dir)
    assert_snapshot_equals(spark, work_dir, messy)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"doi_id": [1]}, "doi is missing"),
        ({"doi_id": ["1"], "doi": ["x"]}, "doi_id is string, expected bigint"),
    ],
)
def test_schema_mismatch_fails_before_any_write(
    spark, catalog, work_dir, columns, complaint
):
    data_dir = catalog()
    pq.write_table(pa.table(columns), next(Path(data_dir).glob("doi.parquet/*")))
    with pytest.raises(SchemaMismatchError, match=complaint):
        intake.staging_snapshot(spark, data_dir, work_dir)
    assert not Path(work_dir).exists()


def test_snapshot_with_corrupt_table_is_not_published(spark, catalog, work_dir):
    data_dir = catalog(**make_published_tables("a"))
    # Corrupt the bytes after the Parquet magic number, leaving the schema readable.
    corrupt_file = next(Path(data_dir).glob("participant.parquet/*"))
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 20 + corrupt_file.read_bytes()[24:])
    with pytest.raises(Exception, match="participant.parquet"):
        intake.staging_snapshot(spark, data_dir, work_dir)
    assert not Workspace(spark, work_dir).export(intake.SNAPSHOT).is_published()


def test_rows_with_invalid_foreign_keys_are_quarantined_with_reasons(
    spark, catalog, work_dir
):
    links = [(1, 1), (1, None), (9, 1), (9, 1), (None, 9)]
    intake.staging_link_audit(
        spark,
        catalog(**make_published_tables("a") | {"file_participant": links}),
        work_dir,
    )
    quarantine = Workspace(spark, work_dir).quarantine("file_participant")
    assert sorted_tuples(quarantine.read(), "file_id", "participant_id", "reasons") == [
        (1, None, ["null participant_id"]),
        (9, 1, ["dangling file_id"]),
        (9, 1, ["dangling file_id"]),
        (None, 9, ["dangling participant_id", "null file_id"]),
    ]


def insert_rows(df, database, table):
    """Append rows with uppercased column names, since Derby uppercases unquoted names and Spark quotes those it creates."""
    df.toDF(*map(str.upper, df.columns)).write.jdbc(database.url, table, mode="append")


@pytest.fixture
def database(spark, messy_dir, tmp_path):
    """Load the messy catalog into Spark's bundled Derby database, which runs in-process and opens no port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    source = Database(f"jdbc:derby:memory:{uuid4().hex};create=true", connections=3)
    for name in STAGING_SCHEMAS:
        df = read_table(spark, messy_dir, name)
        if name == "participant":
            df = df.withColumn("redcap_id", F.col("redcap_id").cast("binary"))
        insert_rows(df, source, source.table_names.get(name, name))
    return source


def test_extract_reads_in_parallel_without_losing_rows(
    spark, database, messy, messy_dir, work_dir
):
    partition_counts_df = (
        database.read(spark, "data_file").groupBy(F.spark_partition_id()).count()
    )
    assert sorted(sorted_tuples(partition_counts_df, "count")) == [(5,), (32,), (33,)]
    profile_df = intake.staging_database_extract(spark, database, work_dir=work_dir)
    assert_same_rows(profile_df, run_sql(messy_dir, intake_sql.COLUMN_PROFILES))
    assert_snapshot_equals(spark, work_dir, messy)


def test_extract_is_published_only_without_concurrent_writes(
    spark, database, messy, work_dir, monkeypatch
):
    new_rows = [{"doi_id": key, "doi": "new"} for key in (101, 102)]
    pending_rows = list(new_rows)
    write_tables = intake._write_tables

    def write_with_concurrent_insert(staging, folder):
        write_tables(staging, folder)
        if pending_rows:
            insert_rows(
                spark.sql(
                    "SELECT bigint(:doi_id) AS doi_id, :doi AS doi", pending_rows.pop()
                ),
                database,
                "doi",
            )

    monkeypatch.setattr(intake, "_write_tables", write_with_concurrent_insert)
    with pytest.raises(VerificationError):
        intake.staging_database_extract(spark, database, 1, work_dir)
    assert not Workspace(spark, work_dir).export(intake.SNAPSHOT).is_published()
    intake.staging_database_extract(spark, database, 2, work_dir)
    assert_snapshot_equals(spark, work_dir, messy | {"doi": messy["doi"] + new_rows})
