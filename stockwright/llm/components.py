"""Connected components using union-find, both within a task and across an edge DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.corpus import skew_safe_join
from stockwright.sources.scratch import Materializer

EDGE_SCHEMA = "node long, parent long"

# Number of edges per union-find chunk; uses about 150 MB per task.
LINKS_PER_PORTION = 1_000_000


def union_find(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return one edge from each non-root ``node`` to the smallest id in its component."""
    ids, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parents != np.arange(len(ids))
    return pa.table({"node": ids[has_parent], "parent": ids[parents[has_parent]]})


def _union_find_in_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on bounded chunks of edges.

    The edge of the highest node is carried over to the next chunk, so if the input is sorted by
    node, each node ends up with a single parent.
    """

    def contract_chunk(buffer: list[pa.RecordBatch]) -> pa.Table:
        return union_find(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    buffer = []
    for batch in batches:
        buffer.append(pa.record_batch(batch.columns, ["node", "parent"]))
        if sum(map(len, buffer)) >= LINKS_PER_PORTION:
            edges = contract_chunk(buffer)
            yield from edges[:-1].to_batches()
            buffer = edges[-1:].to_batches()
    if buffer:
        yield from contract_chunk(buffer).to_batches()


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.mapInArrow(_union_find_in_chunks, EDGE_SCHEMA)


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, below, above)"
    )
    counts_df = endpoints_df.groupBy("id").agg(
        (F.sum("below") + F.max("above")).alias("uses")
    )
    return not counts_df.filter(F.col("uses") > 1).count()


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each node to the smallest id in its component, given ``node``-``parent`` edges.

    That root id is the node's ``parent`` in the result and has no row of its own. Each iteration
    contracts the edges of each node, then repoints each edge to its grandparent. These are the
    small-star and large-star steps of Kiveris et al. (2014): the edge count never grows, the number
    of iterations is logarithmic in component size, and no task receives a whole component.

    High-degree nodes do not cause skew either: edges are contracted within each partition before
    the shuffle by node, and the join on parent is broadcast or salted.
    """
    while True:
        partitioned_df = _contract_edges(edges_df.select("node", "parent")).repartition(
            "node"
        )
        edges_df = materialize(
            _contract_edges(partitioned_df.sortWithinPartitions("node"))
        )
        if _has_converged(edges_df):
            return edges_df
        grandparents_df = (
            edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges_df = skew_safe_join(
            edges_df, materialize(grandparents_df), "parent", "left"
        )
        edges_df = edges_df.withColumn("parent", F.coalesce("grandparent", "parent"))
