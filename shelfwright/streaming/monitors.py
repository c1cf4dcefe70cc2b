"""Streaming metrics for releases and indexer traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, TimestampType

from shelfwright.functions.versions import is_live
from shelfwright.operators.intervals import merge_intervals
from shelfwright.operators.joins import skew_join
from shelfwright.operators.requests import get_accepted_file_requests, route_requests
from shelfwright.schemas import ID, TEXT, VERSION, struct
from shelfwright.sources.tables import read_table
from shelfwright.storage.workspace import Workspace
from shelfwright.streaming.batches import (
    DEFAULT_TRIGGER,
    Pace,
    add_counts_idempotent,
    append_idempotent,
    deduplicate_across_batches,
    is_batch_committed,
    run_stream,
    filter_to_batch_range,
)

RATE_WINDOW, RATE_SLIDE = "1 hour", "15 minutes"
BURST_GAP = timedelta(minutes=5)
DELIVERY_DEADLINE = timedelta(minutes=10)

_COUNT, _TIME = LongType(), TimestampType()
RELEASE_COUNTS_SCHEMA = struct(
    release_version=VERSION, file_count=_COUNT, live_count=_COUNT, n_unmatched=_COUNT
)
REQUEST_RATES_SCHEMA = struct(
    window_start=_TIME,
    route=TEXT,
    n_requests=_COUNT,
    n_rejected=_COUNT,
    n_arguments=_COUNT,
)
REINDEX_TASKS_SCHEMA = struct(
    doc_id=TEXT, first_at=_TIME, last_at=_TIME, n_requests=_COUNT
)
DELIVERIES_SCHEMA = struct(
    request_id=ID,
    route=TEXT,
    n_lines=_COUNT,
    first_sent_at=_TIME,
    delivered=BooleanType(),
)


def stream_release_counts(
    spark: SparkSession,
    data_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain running counts of matched, live and unmatched rows per release."""
    state = Workspace(spark, work_dir).within("release_counts")
    counts = state.table("counts").create(RELEASE_COUNTS_SCHEMA)
    files = read_table(spark, data_dir, "data_file")

    def count_rows(batch_df: DataFrame, batch_id: int) -> None:
        # Count every row as unmatched, then subtract the matches. An outer join would shuffle all files in each batch.
        all_rows = batch_df.select("release_version", F.lit(1).alias("n_unmatched"))
        matched_rows = batch_df.join(files, "file_id").select(
            "release_version",
            F.lit(1).alias("file_count"),
            is_live().cast("int").alias("live_count"),
            F.lit(-1).alias("n_unmatched"),
        )
        increments = all_rows.unionByName(matched_rows, allowMissingColumns=True)
        add_counts_idempotent(counts, increments, ["release_version"], batch_id)

    run_stream(pace.stream(spark, data_dir, "ar_file_info"), count_rows, state, pace)
    return counts.read()


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
    work_dir: str | None = None,
) -> DataFrame:
    """Count requests, rejections and distinct arguments per route, in sliding one-hour windows."""
    state = Workspace(spark, work_dir).within("request_rates")
    rates = state.table("rates").create(REQUEST_RATES_SCHEMA)
    seen_requests = state.table("seen_requests", "request_id")
    seen_arguments = state.table("seen_arguments", "window_start", "route", "argument")
    group_keys = ["window_start", "route"]

    def count_requests(batch_df: DataFrame, batch_id: int) -> None:
        requests = deduplicate_across_batches(seen_requests, batch_df, batch_id)
        windowed = requests.withColumn(
            "window_start", F.window("received_at", RATE_WINDOW, RATE_SLIDE)["start"]
        )
        arguments = deduplicate_across_batches(
            seen_arguments, windowed.select(*group_keys, "argument").dropna(), batch_id
        )
        increments = windowed.selectExpr(
            *group_keys, "1 AS n_requests", "int(status != 'ok') AS n_rejected"
        ).unionByName(
            arguments.selectExpr(*group_keys, "1 AS n_arguments"),
            allowMissingColumns=True,
        )
        add_counts_idempotent(rates, increments, group_keys, batch_id)

    routed = route_requests(pace.stream(spark, data_dir, "index_request"))
    run_stream(
        routed.select("request_id", "received_at", "route", "argument", "status"),
        count_requests,
        state,
        pace,
    )
    return rates.read()


def stream_request_debounce(
    spark: SparkSession,
    data_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
    work_dir: str | None = None,
) -> DataFrame:
    """Debounce each burst of requests for a file into one reindex task. A late request may merge two bursts."""
    state = Workspace(spark, work_dir).within("request_debounce")
    tasks = state.table("tasks", "doc_id", "first_at").create(REINDEX_TASKS_SCHEMA)
    seen_requests = state.table("seen_requests", "request_id")

    def extend_bursts(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(tasks, batch_id):
            return
        requests = deduplicate_across_batches(seen_requests, batch_df, batch_id)
        cutoff = requests.agg(F.min("received_at") - BURST_GAP).scalar()
        existing_tasks = tasks.read(
            matching=requests.select("doc_id").distinct()
        ).where(F.col("last_at") >= cutoff)
        new_tasks = requests.selectExpr(
            "doc_id",
            "received_at AS first_at",
            "received_at AS last_at",
            "1 AS n_requests",
        )
        tasks.merge(
            _merge_bursts(new_tasks.unionByName(existing_tasks)),
            deletes=existing_tasks,
            batch_id=batch_id,
        )

    run_stream(
        get_accepted_file_requests(pace.stream(spark, data_dir, "index_request")),
        extend_bursts,
        state,
        pace,
    )
    return tasks.read()


def stream_request_delivery(
    spark: SparkSession,
    data_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
    work_dir: str | None = None,
) -> DataFrame:
    """Join accepted requests to their payload lines and flag requests with no line sent by the deadline.

    Either stream may be ahead of the other, so each batch recomputes the status of every request it references.
    """
    state = Workspace(spark, work_dir).within("request_delivery")
    requests = (
        route_requests(pace.stream(spark, data_dir, "index_request"))
        .where((F.col("status") == "ok") & (F.col("route") != "repository"))
        .select("request_id", "route", "received_at")
    )
    lines = pace.stream(spark, data_dir, "bulk_line").drop("line_text")
    stream = requests.unionByName(lines, allowMissingColumns=True)
    events = state.table("events").create(stream.schema)
    deliveries = state.table("deliveries", "request_id").create(DELIVERIES_SCHEMA)

    def update_deliveries(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(events, batch_df, batch_id)
        request_ids = batch_df.select("request_id").distinct()
        related_events = skew_join(
            filter_to_batch_range(events, batch_df, "request_id"),
            request_ids,
            "request_id",
            "left_semi",
        )
        deliveries.merge(_compute_delivery_status(related_events))

    run_stream(stream, update_deliveries, state, pace)
    return deliveries.read()


def _merge_bursts(bursts: DataFrame) -> DataFrame:
    intervals = bursts.selectExpr(
        "doc_id",
        "unix_micros(first_at) AS start",
        "unix_micros(last_at) AS end",
        "n_requests AS weight",
    )
    return merge_intervals(
        intervals, ["doc_id"], gap=BURST_GAP // timedelta(microseconds=1)
    ).selectExpr(
        "doc_id",
        "timestamp_micros(start) AS first_at",
        "timestamp_micros(end) AS last_at",
        "weight AS n_requests",
    )


def _compute_delivery_status(events: DataFrame) -> DataFrame:
    requests = events.select("request_id", "route", "received_at").dropna().distinct()
    lines = events.select("request_id", "line_no", "sent_at").dropna().distinct()
    on_time_stats = (
        skew_join(lines, requests, "request_id")
        .where(
            F.col("sent_at").between(
                F.col("received_at"), F.col("received_at") + DELIVERY_DEADLINE
            )
        )
        .groupBy("request_id")
        .agg(F.count("*").alias("n_lines"), F.min("sent_at").alias("first_sent_at"))
    )
    deliveries = requests.join(on_time_stats, "request_id", "left").fillna(
        {"n_lines": 0}
    )
    return deliveries.withColumn("delivered", F.col("n_lines") > 0)
