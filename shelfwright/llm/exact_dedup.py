"""Exact deduplication as a stateful stream over an append-only directory of Parquet files.

Texts are duplicates if they are identical after ASCII lower-casing; null is treated as empty. The row with the
largest ``doc_id`` in each duplicate group is kept. Null ids sort lowest, and only one copy of a repeated row is kept.

One stream hashes the rows of each new file into a ledger. A second stream aggregates the ledger into keyed RocksDB
state with no expiry. For each digest, the state stores a count plus the id and *locator* (file path and row index)
of two rows: the first one seen and the one to keep. No text is stored in state. When a digest repeats, both texts
are fetched by locator and compared in full, so even a hash collision cannot merge different texts. Partial
aggregation runs before the shuffle, and even a very large group needs only one state row. No UDFs are used.

Deduplication decisions are stored as plain Parquet, partitioned by batch id.
"""

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.llm.rows import anti_join, lookup_join, bloom_prefilter
from shelfwright.llm.text import ascii_lower, empty_string_if_null
from shelfwright.operators.joins import skew_join
from shelfwright.operators.merging import create_empty_df
from shelfwright.session import clone_session
from shelfwright.sources.tables import stream_files
from shelfwright.storage.files import SharedPath
from shelfwright.storage.scratch import materialize, scratch_folder
from shelfwright.storage.workspace import Workspace
from shelfwright.streaming.batches import DEFAULT_TRIGGER, run_stream

# Keep state on disk, with one small cache shared by all partitions on an executor.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_LOCATOR_TYPE = "struct<file: string, row: long>"
_DECISIONS_SCHEMA = (
    f"digest string, doc_id long, locator {_LOCATOR_TYPE}, group_size long, "
    f"keeper struct<doc_id: long, locator: {_LOCATOR_TYPE}>, collides boolean"
)


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash as lower-case hexadecimal. This is the default digest."""
    return F.sha2(text, 256)


def deduplicate_files(
    spark: SparkSession,
    path: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Deduplicate the files at ``path`` not yet recorded in ``state_dir``, and report on all rows processed so far.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` for each row. An interrupted
    run resumes on the next call. Files may be added but never modified or deleted: the run fails if a text needed to
    verify a digest match is missing.
    """
    state_dir = state_dir or scratch_folder(spark)
    session = clone_session(spark, _STATE_STORE_CONFIG)
    workspace = Workspace(session, state_dir)
    schema = session.read.parquet(path).select("doc_id", "text").schema
    decisions = SharedPath(spark, f"{workspace.path}/decisions")
    if (decisions / "versions").exists():
        raise ValueError(
            f"{decisions} is not partitioned by batch id; start again with a new state folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        corpus = batch_df.sparkSession.read.schema(schema).parquet(path)
        _write_once(
            _flag_hash_collisions(materialize(batch_df), corpus),
            decisions / f"batch_id={batch_id}",
        )

    ledger = _hash_new_files(
        stream_files(session, path, schema, files_per_batch),
        workspace,
        digest,
        files_per_batch,
    )
    run_stream(
        ledger.unionByName(_build_digest_state(ledger), allowMissingColumns=True),
        process_batch,
        workspace,
        DEFAULT_TRIGGER,
        "update",
    )
    return _build_dedup_report(
        _read_decisions(spark, decisions), spark.read.schema(schema).parquet(path)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the deduplicated rows. The input is staged in scratch files to give the stream a source and locators."""
    spark = docs.sparkSession
    path = scratch_folder(spark)
    staged_columns = [
        name if re.fullmatch("(?i)doc_id|text", name) else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    docs.toDF(*staged_columns).write.parquet(path)
    duplicates = deduplicate_files(spark, path).where(~F.col("kept"))
    staged_rows = spark.read.parquet(path).select(
        _row_locator(), F.struct(*staged_columns).alias("row")
    )
    return (
        anti_join(staged_rows, duplicates, "locator")
        .select("row.*")
        .toDF(*docs.columns)
    )


def _normalised_text() -> Column:
    return ascii_lower(empty_string_if_null("text"))


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _hash_new_files(
    input_stream: DataFrame,
    workspace: Workspace,
    digest: Callable[[Column], Column],
    files_per_batch: int | None,
) -> DataFrame:
    """Append new digests to the ledger and return it as a stream, so its two readers share one scan of the texts."""
    entries = input_stream.select(
        digest(_normalised_text()).alias("digest"),
        F.col("doc_id").cast("long"),
        _row_locator(),
    )
    ledger_path = f"{workspace.path}/ledger"
    writer = entries.writeStream.option(
        "checkpointLocation", f"{workspace.path}/ledger_progress"
    )
    writer.trigger(availableNow=True).start(ledger_path, "parquet").awaitTermination()
    return stream_files(workspace.spark, ledger_path, entries.schema, files_per_batch)


def _build_digest_state(ledger: DataFrame) -> DataFrame:
    """Aggregate state per digest. Batch timestamps are checkpointed, so a replay selects the same ``first`` row."""
    return (
        ledger.withColumn("arrival", F.current_timestamp())
        .groupBy("digest")
        .agg(
            F.count("*").alias("group_size"),
            F.min(F.struct("arrival", "doc_id", "locator")).alias("first"),
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
        )
    )


def _flag_hash_collisions(batch_df: DataFrame, corpus: DataFrame) -> DataFrame:
    """Join new rows to their digest state and flag those whose bytes differ from the first text with that digest."""
    is_state = F.col("group_size").isNotNull()
    states = batch_df.where(is_state).select(
        "digest", "group_size", "keeper", F.col("first.locator").alias("original")
    )
    unique_rows = states.where(F.col("group_size") == 1).select(
        "digest", "keeper.*", "group_size", "keeper"
    )
    new_rows = batch_df.where(~is_state).select("digest", "doc_id", "locator")
    matches = materialize(
        skew_join(new_rows, states.where(F.col("group_size") > 1), "digest")
    )

    texts = _fetch_texts(
        corpus,
        matches.select(F.explode(F.array("locator", "original")).alias("locator")),
    )
    text_pairs = skew_join(
        skew_join(matches, texts, "locator", "left"),
        texts.toDF("original", "first"),
        "original",
        "left",
    )
    missing_text_error = F.raise_error(
        F.concat(F.lit("a text with this digest is no longer in its file: "), "digest")
    )
    is_collision = F.coalesce(
        F.col("bytes") != F.col("first"), missing_text_error
    ).alias("collides")
    return unique_rows.withColumn("collides", F.lit(False)).unionByName(
        text_pairs.select(*unique_rows.columns, is_collision)
    )


def _fetch_texts(corpus: DataFrame, locators: DataFrame) -> DataFrame:
    """Return the normalised ``bytes`` for each requested ``locator``, plus any Bloom filter false positives.

    Only the referenced files are read. Their paths are collected to the driver, but that list is no larger than
    Spark's own file listing.
    """
    file_paths = [
        row.file for row in locators.select("locator.file").distinct().collect()
    ]
    candidates = corpus.where(F.col("_metadata.file_path").isin(file_paths)).select(
        _row_locator(), "text"
    )
    texts = bloom_prefilter(candidates, locators, "locator").select(
        "locator", _normalised_text().cast("binary").alias("bytes")
    )
    return materialize(texts)


def _write_once(rows: DataFrame, partition: SharedPath) -> None:
    """Write a batch idempotently. Each attempt uses its own directory, so nothing is overwritten or deleted."""
    if not _list_successful_attempts(partition):
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{partition}/attempt={uuid4()}")


def _list_successful_attempts(partition: SharedPath) -> list[str]:
    return [
        str(partition / name)
        for name in partition.names()
        if (partition / name / "_SUCCESS").exists()
    ]


def _read_decisions(spark: SparkSession, decisions: SharedPath) -> DataFrame:
    """Read the decisions from one successful write attempt per batch."""
    schema = StructType.fromDDL(_DECISIONS_SCHEMA)
    attempt_paths = []
    for name in decisions.names("batch_id=*"):
        if not (successful_attempts := _list_successful_attempts(decisions / name)):
            raise FileNotFoundError(f"no finished write in {decisions / name}")
        attempt_paths.append(successful_attempts[0])
    return (
        spark.read.schema(schema).parquet(*attempt_paths)
        if attempt_paths
        else create_empty_df(spark, schema)
    )


def _build_dedup_report(decisions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Join each row to the latest state of its digest, regrouping by text bytes where hashes collided."""
    latest_state = F.max(F.struct("group_size", "keeper")).alias("group")
    groups = (
        decisions.where(F.col("group_size") > 1)
        .groupBy("digest")
        .agg(latest_state, F.max("collides").alias("mixed"))
    )
    rows = lookup_join(decisions, groups, "digest", "left").select(
        "digest",
        "doc_id",
        "locator",
        F.coalesce("group", F.struct("group_size", "keeper")).alias("group"),
        F.coalesce("mixed", F.lit(False)).alias("mixed"),
    )
    if not decisions.where("collides").isEmpty():
        rows = rows.where(~F.col("mixed")).unionByName(
            _resolve_hash_collisions(rows.where("mixed").drop("group"), corpus)
        )
    return rows.select(
        "doc_id",
        F.col("group.keeper.doc_id").alias("keep_id"),
        "group.group_size",
        (F.col("locator") == F.col("group.keeper.locator")).alias("kept"),
        "digest",
        "locator",
    )


def _resolve_hash_collisions(rows: DataFrame, corpus: DataFrame) -> DataFrame:
    texts = rows.join(_fetch_texts(corpus, rows), "locator")
    group_state = F.struct(
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
    )
    return skew_join(
        texts, texts.groupBy("bytes").agg(group_state.alias("group")), "bytes"
    ).drop("bytes")
