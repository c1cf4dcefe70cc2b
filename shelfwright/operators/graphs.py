"""Connected components and pointer chain resolution, each in a logarithmic number of iterations."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import skew_join
from shelfwright.storage.scratch import materialize, materialize_with_metrics

# Approximate number of edges a task processes at a time, which bounds its memory use.
EDGES_PER_BLOCK = 2_000_000

# Enough doublings to cover any chain whose length fits in a 64-bit integer.
_MAX_POINTER_JUMPS = 62


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``node`` -> ``target`` chains, returning each node's final ``target`` and number of ``hops``.

    Each node has at most one pointer. Uses pointer jumping: every iteration advances the unresolved nodes
    to their target's target, which doubles the distance covered.
    """
    state = pointers.select(
        "node",
        "target",
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("done"),
    )
    for _ in range(_MAX_POINTER_JUMPS):
        successors = state.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "done").alias("ahead"),
        )
        advanced = skew_join(
            state.where(~F.col("done")), successors, "target", "left"
        ).select(
            "node",
            F.coalesce("ahead.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
            F.coalesce("ahead.done", F.lit(True)).alias("done"),
        )
        state, metrics = materialize_with_metrics(
            state.where("done").unionByName(advanced),
            unfinished=F.count_if(~F.col("done")),
        )
        if not metrics["unfinished"]:
            return state.drop("done")
    raise ValueError("the pointers form a cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a`` - ``b`` with a ``component``, the id of one member.

    In each iteration, every task finds a root for each component of its local edges. A node seen by
    several tasks takes one of their roots at random as its label, and the edges between different labels
    form the next, much smaller graph. No task ever needs all the edges of a node or a component.
    """
    levels = []
    while True:
        local_roots = materialize(
            edges.select("a", "b").mapInArrow(
                make_block_root_finder(EDGES_PER_BLOCK), "node long, root long"
            )
        )
        random_root = F.min_by("root", F.xxhash64("root", F.lit(len(levels))))
        labels, metrics = materialize_with_metrics(
            local_roots.groupBy("node").agg(
                random_root.alias("component"),
                (F.min("root") < F.max("root")).alias("torn"),
            ),
            torn=F.count_if("torn"),
        )
        levels.append(labels.drop("torn"))
        if not metrics["torn"]:
            return _compose_labels(levels)
        edges = _contract_edges(local_roots, levels[-1])


def _contract_edges(local_roots: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each node-root edge with their labels, dropping self-loops and duplicates."""
    source_labelled = skew_join(local_roots, labels, "node").select(
        F.col("component").alias("a"), F.col("root").alias("node")
    )
    edges = skew_join(source_labelled.distinct(), labels, "node").select(
        "a", F.col("component").alias("b")
    )
    return edges.where(F.col("a") != F.col("b")).distinct()


def _compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Propagate labels from the smallest level back to the first, so that each level is joined only once."""
    labels = levels[-1]
    for fine_labels in reversed(levels[:-1]):
        coarse_labels = labels.toDF("component", "later")
        labels = skew_join(fine_labels, coarse_labels, "component", "left").select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def make_block_root_finder(
    block_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that maps each block of edges to one ``node``, ``root`` row per node.

    It is a closure so that executors need numpy and Arrow, but not this package.
    """

    def find_block_roots(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(block).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, n_edges = [], 0
        for batch in batches:
            block.append(batch)
            n_edges += batch.num_rows
            if n_edges >= block_size:
                yield find_block_roots(block)
                block, n_edges = [], 0
        if block:
            yield find_block_roots(block)

    return find_roots
