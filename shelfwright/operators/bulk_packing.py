"""Split a sequence of bulk actions into size-limited requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.operators.bulk_lines import ACTION_ORDER, LINE_KEY
from shelfwright.operators.ordering import with_running_offset


def action_text() -> Column:
    """Return an action's one or two raw lines, each terminated by a newline."""
    return F.concat(F.concat_ws("\n", "line_text", "doc_text"), F.lit("\n"))


def assign_chunks(actions: DataFrame, max_bytes: int) -> DataFrame:
    """Compute ``n_bytes``, ``chunk_no`` and ``position`` for each action, preserving log order.

    Greedy packing cannot be parallelized. Instead, the byte sequence is split into buckets of 90% of
    ``max_bytes``, and each action goes to the chunk of the bucket that contains its start offset. The
    remaining 10% is headroom for the bucket's last action; if it still overflows, that action follows
    in its own chunk. Chunk numbers are increasing but not consecutive.
    """
    if max_bytes < 1:
        raise ValueError(f"the size limit must be positive, not {max_bytes}")
    bucket_bytes = max_bytes - max_bytes // 10
    action_sizes = actions.select(
        *ACTION_ORDER,
        "doc_id",
        F.octet_length(action_text()).cast("long").alias("n_bytes"),
    )
    bucket = F.expr(f"offset DIV {bucket_bytes}")
    overflows = F.col("offset") + F.col("n_bytes") > bucket * bucket_bytes + max_bytes
    position = F.row_number().over(Window.partitionBy("chunk_no").orderBy("offset"))
    return (
        with_running_offset(action_sizes, ACTION_ORDER, "n_bytes", "offset")
        .withColumn("chunk_no", 2 * bucket + 1 + overflows.cast("long"))
        .select(
            *LINE_KEY,
            "doc_id",
            "n_bytes",
            "chunk_no",
            position.cast("long").alias("position"),
        )
    )


def build_chunk_payloads(actions: DataFrame, chunk_assignments: DataFrame) -> DataFrame:
    """Build one row per chunk with its ready-to-send ``payload``. The size limit bounds every group."""
    texts = actions.select(*LINE_KEY, action_text().alias("text")).join(
        chunk_assignments, list(LINE_KEY)
    )
    sorted_actions = F.sort_array(F.collect_list(F.struct("position", "text")))
    return texts.groupBy("chunk_no").agg(
        F.count("*").alias("n_actions"),
        F.array_join(sorted_actions["text"], "").alias("payload"),
    )
