"""Select the best root-to-leaf paths of reply trees using self-joins on narrow rows.

Messages have ``tree_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``. Each
self-join doubles the ancestor distance (pointer jumping), so a tree of depth d takes log2(d) joins
and no tree is ever collected into a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    nullif,
    when,
    zeroifnull,
)

from wiredesk.llm.columns import make_struct
from wiredesk.operators.skew import lookup_join
from wiredesk.sources.files import materialise


def convert_turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to linear reply trees.

    Each row replies to the previous one. Null turns sort last, ties within a turn are broken by
    role and text, and duplicate rows are preserved.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(turn_window)
    return turns.select(
        col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        nullif(row_number - 1, lit(0)).alias("parent_id"),
        lit(0.0).alias("score"),
        "role",
        "text",
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on each tree's best paths: ``tree_id``, ``branch`` (1 is best),
    ``branch_score``, ``position`` (0 is the root), ``role`` and ``text``.

    Paths are ranked by mean score, then by descending length, then by leaf id. Null scores count as
    0, and null tree or message ids are treated as ordinary ids. A message with a null or missing
    parent is a root. Messages in or below a cycle are excluded. Rows with the same ids are
    deduplicated, keeping the maximum by score, parent, role and text. Other columns are ignored,
    and empty input returns no rows.
    """
    id_type = messages.schema["message_id"].dataType
    node = make_struct(tree=col("tree_id"), message=col("message_id"))
    parent = make_struct(tree=col("tree_id"), message=col("parent_id").cast(id_type))
    content = make_struct(
        score=coalesce(col("score").cast("double"), lit(0.0)),
        above=when(col("parent_id").isNotNull(), parent),
        role=col("role"),
        text=col("text"),
    )
    deduplicated = messages.groupBy("tree_id", "message_id").agg(
        F.max(content).alias("content")
    )
    nodes = materialise(
        deduplicated.select(node.alias("node"), "content.*"), "messages"
    )
    path_stats, jumps = _compute_ancestor_jumps(nodes)
    leaves = _rank_leaves(nodes, path_stats).where(col("branch") <= branches)
    path_nodes = _expand_leaf_paths(materialise(leaves, "leaves"), jumps)
    return path_nodes.join(nodes, "node").select(
        col("node.tree").alias("tree_id"),
        "branch",
        "branch_score",
        "position",
        "role",
        "text",
    )


def _compute_ancestor_jumps(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's path ``length`` and ``total`` score, and a 2^k-th ancestor table per k."""
    state = nodes.select(
        "node", "above", lit(1).alias("length"), col("score").alias("total")
    )
    jumps, prev_remaining = [], None
    while True:
        finished = state.where("above IS NULL")
        pending = state.where("above IS NOT NULL")
        remaining = pending.count()
        # In a tree, some node reaches its root every iteration. Otherwise only cycles remain.
        if remaining in (0, prev_remaining):
            return finished, jumps
        prev_remaining = remaining
        jumps.append(pending.select("node", "above"))
        ancestors = state.toDF("above", "next", "steps", "gain")
        advanced = lookup_join(pending, ancestors, "above", "left").select(
            "node",
            col("next").alias("above"),
            (col("length") + zeroifnull("steps")).alias("length"),
            (col("total") + zeroifnull("gain")).alias("total"),
        )
        state = materialise(finished.union(advanced), "ancestors")


def _expand_leaf_paths(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Add each leaf's ancestors, applying the longest jumps first to defer row growth."""
    path_nodes = leaves
    for level, jump in reversed(list(enumerate(jumps))):
        joined = path_nodes.where(col("position") >= 2**level).join(jump, "node")
        ancestors = joined.select(
            "branch", "branch_score", "above", col("position") - 2**level
        )
        path_nodes = materialise(path_nodes.union(ancestors), "paths")
    return path_nodes


def _rank_leaves(nodes: DataFrame, path_stats: DataFrame) -> DataFrame:
    parents = nodes.select(col("above").alias("node")).distinct()
    rank_window = Window.partitionBy("node.tree").orderBy(
        desc("branch_score"), desc("length"), "node"
    )
    return (
        path_stats.join(parents, "node", "left_anti")
        .withColumn("branch_score", col("total") / col("length"))
        .withColumn("branch", F.row_number().over(rank_window))
        .select("branch", "branch_score", "node", (col("length") - 1).alias("position"))
    )
