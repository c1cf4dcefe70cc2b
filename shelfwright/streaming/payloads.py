"""Streaming job that applies bulk payload lines to the index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.nested import flatten
from shelfwright.operators.bulk_effects import (
    apply_effects,
    combine_effects,
    is_last_action_delete,
    compute_net_effects,
)
from shelfwright.operators.bulk_lines import (
    LINE_KEY,
    UNPAIRED_KINDS,
    filter_complete_actions,
    get_unmatched_lines,
    pair_lines,
)
from shelfwright.schemas import INDEX_NAME, TEXT, with_fields
from shelfwright.session import run_concurrently
from shelfwright.storage.scratch import materialize
from shelfwright.storage.table import StoredTable
from shelfwright.storage.workspace import Workspace
from shelfwright.streaming.batches import (
    DEFAULT_TRIGGER,
    Pace,
    is_batch_committed,
    run_stream,
)


def stream_bulk_apply(
    spark: SparkSession,
    data_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply payload lines as they arrive, giving the same result as applying them in the order they were sent.

    An update or document line is buffered in a state table until its matching line arrives. Late duplicates
    of already paired lines are buffered too. The net effect on each document is stored, so that a
    late-arriving action can be reconciled with those already applied.
    """
    workspace = Workspace(spark, work_dir)
    index = workspace.working_index(data_dir)
    state = workspace.within("bulk_apply")
    stream = pace.stream(spark, data_dir, "bulk_line")
    pending_lines = state.table("waiting_lines", *LINE_KEY).create(stream.schema)
    quarantine = state.quarantine("bulk_line", *LINE_KEY).create(
        with_fields(stream.schema, kind=TEXT)
    )

    def apply_lines(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(pending_lines, batch_id):
            return
        adjacent_keys = batch_df.selectExpr(
            "request_id", "explode(array(line_no - 1, line_no + 1)) AS line_no"
        )
        adjacent_lines = pending_lines.read(matching=adjacent_keys.distinct())
        pairs = materialize(pair_lines(batch_df.unionByName(adjacent_lines)))
        unmatched_lines = get_unmatched_lines(pairs)
        is_unpaired = F.col("kind").isin(*UNPAIRED_KINDS)
        run_concurrently(
            spark,
            lambda: _apply_actions(
                filter_complete_actions(pairs, INDEX_NAME),
                state.table("effects", "doc_id"),
                index,
            ),
            lambda: quarantine.merge(unmatched_lines.where(~is_unpaired)),
        )
        # Commit this last: the steps above are safe to retry only while the adjacent lines are still buffered.
        pending_lines.merge(
            unmatched_lines.where(is_unpaired),
            deletes=adjacent_lines,
            batch_id=batch_id,
        )

    run_stream(stream, apply_lines, state, pace)
    return flatten(index.read())


def _apply_actions(
    actions: DataFrame, effects: StoredTable, index: StoredTable
) -> None:
    net_effects = materialize(compute_net_effects(actions, index.read().schema))
    if not effects.create(net_effects.schema).is_unwritten():
        net_effects = materialize(
            combine_effects(net_effects.unionByName(effects.read(matching=net_effects)))
        )
    documents = apply_effects(index.read(matching=net_effects), net_effects)
    run_concurrently(
        index.spark,
        lambda: effects.merge(net_effects),
        lambda: index.merge(documents, net_effects.where(is_last_action_delete())),
    )
