"""Connected components and PageRank over undirected edges with endpoints ``a`` and ``b``."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    first,
    inline,
    lit,
    nvl,
    row_number,
    struct,
    xxhash64,
)

from wiredesk.operators.skew import lookup_join
from wiredesk.session import MAX_TASK_EDGES
from wiredesk.sources.files import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``root`` that uniquely identifies its connected component.

    Each level partitions the edges evenly, regardless of node degree, and every task contracts
    its local edges. A node that appears in several partitions links their roots, and these links
    form the next level's smaller graph. Stars collapse immediately and paths shrink geometrically.
    """
    max_task_edges = MAX_TASK_EDGES.get(edges.sparkSession)
    edges = materialise(edges.where(col("a") != col("b")).distinct(), "edges")
    node_type = edges.schema["a"].dataType.simpleString()
    levels = []
    while True:
        num_partitions = max(1, math.ceil(edges.count() / max_task_edges))
        ranked = edges.repartition(num_partitions, "a", "b").withColumns(
            {f"rank_{end}": xxhash64(lit(len(levels)), end) for end in "ab"}
        )
        local_roots = ranked.mapInArrow(
            _contract_edges, f"node {node_type}, root {node_type}"
        )
        if num_partitions == 1:
            roots = materialise(local_roots, "roots")
            break
        # A node has at most one row per task, and several tasks may have assigned it the same root.
        node_window = Window.partitionBy("node").orderBy("root")
        root_columns = {
            "chosen": first("root").over(node_window),
            "offer": row_number().over(node_window),
        }
        level = materialise(local_roots.withColumns(root_columns), "level")
        levels.append(level.where("offer = 1").select("node", col("root").alias("via")))
        root_edges = (
            level.where("root != chosen").select("chosen", "root").toDF("a", "b")
        )
        edges = materialise(root_edges.distinct(), "edges")

    for level in reversed(levels):
        resolved = lookup_join(level, roots.toDF("via", "root"), "via", "left")
        roots = materialise(
            resolved.select("node", nvl("root", "via").alias("root")), "roots"
        )
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the connected components within one partition of edges.

    The lowest-ranked node becomes the root. Ranks are hashes salted with the level, so tasks
    tend to agree on a root and no ordering of the ids can slow down the contraction.
    """
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[end] for end in "ab" for batch in batches]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [batch[f"rank_{end}"] for end in "ab" for batch in batches]
    )
    rank_order = np.argsort(ranks)
    edges = np.argsort(rank_order)[codes].reshape(2, -1)
    roots = merge_roots(np.arange(len(ranks)), edges)
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each node's root (its component's lowest node) after adding the 2 x n ``edges``."""
    roots = roots.copy()
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each node's degree (``neighbours``) and weighted PageRank ``score``.

    Teleportation is uniform, including from isolated nodes, so it is enough to solve
    ``visits = 1 + damping * inflow`` on the edges and normalise the visits to sum to 1. A graph
    within the per-task edge limit is solved in one task, a larger one with iterative joins.
    """
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    directed_edges = materialise(edges.select(inline(directions), "weight"), "arcs")
    steps = math.ceil(math.log(tolerance) / math.log(damping))
    if directed_edges.count() <= MAX_TASK_EDGES.get(edges.sparkSession):
        solve = partial(_compute_visits_in_task, damping=damping, steps=steps)
        visits = directed_edges.coalesce(1).mapInPandas(
            solve, "node string, visits double"
        )
    else:
        visits = _compute_visits_with_joins(directed_edges, damping, steps, tolerance)
    degrees = directed_edges.groupBy(col("a").alias("node")).count()
    all_nodes = nodes.join(
        materialise(visits, "visits").join(degrees, "node"), "node", "left"
    )
    node_stats = all_nodes.fillna({"visits": 1.0, "count": 0})
    score = col("visits") / node_stats.agg(F.sum("visits")).scalar()
    return node_stats.select(
        "node", col("count").alias("neighbours"), score.alias("score")
    )


def _compute_visits_in_task(
    batches: Iterator[pd.DataFrame], damping: float, steps: int
) -> Iterator[pd.DataFrame]:
    frames = list(batches)
    if not frames:
        return
    directed_edges = pd.concat(frames)
    src, nodes = pd.factorize(directed_edges["a"])
    dst = nodes.get_indexer(directed_edges["b"])
    weight = directed_edges["weight"].to_numpy(float)
    transition_prob = weight / np.bincount(src, weight)[src]
    visits = np.full(len(nodes), 1 / (1 - damping))
    for _ in range(steps):
        visits = 1 + damping * np.bincount(dst, visits[src] * transition_prob)
    yield pd.DataFrame({"node": nodes, "visits": visits})


def _compute_visits_with_joins(
    directed_edges: DataFrame, damping: float, steps: int, tolerance: float
) -> DataFrame:
    outflow = directed_edges.groupBy("a").agg(F.sum("weight").alias("outflow"))
    state = materialise(outflow.withColumn("visits", lit(1 / (1 - damping))), "visits")
    for _ in range(steps):
        contribution = col("visits") * col("weight") / col("outflow")
        inflow = (
            lookup_join(directed_edges, state, "a")
            .groupBy("b")
            .agg(F.sum(contribution))
            .toDF("a", "inflow")
        )
        visits = 1 + damping * col("inflow")
        next_state = state.join(inflow, "a").select(
            "a",
            "outflow",
            visits.alias("visits"),
            F.abs(visits - col("visits")).alias("change"),
        )
        state = materialise(next_state, "visits")
        if state.agg(F.sum("change") / F.sum("visits")).first()[0] < tolerance:
            break
    return state.select(col("a").alias("node"), "visits")
