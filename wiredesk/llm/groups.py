"""Label each group of near duplicates with its minimum member id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, nvl

from wiredesk.operators.graph import connected_components
from wiredesk.operators.skew import lookup_join
from wiredesk.sources.files import materialise


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` has one row per ``node``, and ``edges`` has the endpoint columns ``a`` and ``b``.
    """
    nodes_with_root = nodes.join(connected_components(edges), "node", "left")
    nodes_with_root = materialise(
        nodes_with_root.withColumn("root", nvl("root", "node")), "rooted"
    )
    components = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("least"), count("*").alias("n")
    )
    multi_node_components = materialise(
        components.where("n > 1").drop("n"), "components"
    )
    labeled_nodes = lookup_join(nodes_with_root, multi_node_components, "root", "left")
    component_id = nvl("least", "first_id").alias("component_id")
    return materialise(labeled_nodes.select(*nodes.columns, component_id), "classes")


def spanning_forest_edges(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return a 2 x n array of node-to-root edges, the fewest that keep each component connected."""
    non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
    return np.stack([nodes[non_root_indices], nodes[roots[non_root_indices]]])
