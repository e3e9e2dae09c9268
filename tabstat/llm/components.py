"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that one task groups by itself, in about 120 MB.
FEW_LINKS = 1_000_000


def smallest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``size`` items reaches by the links a-b."""
    label = np.arange(size)
    while len(a):
        # Only tops of groups are moved, so what was joined before stays joined.
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label != label[label]).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The component of every node in one task's links."""
    ends = [np.stack([batch.column(c).to_numpy() for c in ("a", "b")]) for batch in batches]
    if ends:
        nodes, places = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
        found = nodes[smallest_reachable(len(nodes), *places.reshape(2, -1))]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(found)], ["node", "to"])


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Give every node that has a link a component: ``(node, component)``.

    ``links`` holds pairs of long node ids in any order, repeats allowed.  In
    each round every node joins the neighbour (or itself) that comes first in
    an order drawn anew for the round; nodes that joined the same one become
    one node of the next round's graph.  The random order merges a fixed share
    of the nodes on average, chains included, so the number of rounds grows
    with the logarithm of the graph's size.  A node with very many links costs
    no more than its links: they are aggregated before they are shuffled.
    The last ``FEW_LINKS`` links need no more rounds, as one task holds them.

    ``component`` is one of the component's nodes, the same for all of them.
    Each round and the result are written to the checkpoint folder, so that
    queries on the result don't repeat the rounds' joins in their plans; an
    empty table of links gives an empty result.
    """
    graph = links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b"))
    graph = graph.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    steps: list[DataFrame] = []
    while graph.count() > FEW_LINKS:
        order = lambda node: F.struct(F.xxhash64(F.lit(len(steps)), node).alias("order"), node.alias("node"))
        both = graph.union(graph.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("best"))
        joined = first.select(F.col("a").alias("node"), F.least("best", order(F.col("a")))["node"].alias("to")).checkpoint()
        steps.append(joined)
        graph = (
            graph.join(joined.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    steps.append(graph.coalesce(1).mapInArrow(_group_links, "node long, to long"))

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        step = step.select(F.col("node").alias("component"), F.col("to").alias("next"))
        return found.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))

    return reduce(follow, steps[1:], steps[0].select("node", F.col("to").alias("component"))).checkpoint()
