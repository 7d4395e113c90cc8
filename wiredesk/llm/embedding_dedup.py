"""Exact near-duplicate detection by cosine similarity, using dual-tree traversal of cover trees.

Vectors are partitioned into cells. Oversized cells are split around pivots until each fits in a
task, while joins refine the candidate cell pairs level by level, pruning by covering radii. Each
cell is then indexed as a cover tree, and tasks traverse the remaining pairs of trees.

The result is exact, so the cost depends on the data. It is close to linear for vectors of low
intrinsic dimension, and quadratic, though evenly distributed, for high intrinsic dimension. Disk
usage is linear in both cases: vectors are stored and shuffled in their input precision, and are
normalized to double-precision unit vectors only inside tasks.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wiredesk.llm.arrays import concat_ranges, slice_by_size
from wiredesk.llm.columns import let
from wiredesk.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_node_pairs,
)
from wiredesk.llm.groups import spanning_forest_edges, with_component_ids
from wiredesk.llm.tiles import apply_to_pairs
from wiredesk.operators.graph import merge_roots
from wiredesk.operators.skew import lookup_join
from wiredesk.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    eager_shuffle_cleanup,
    parallelism,
)
from wiredesk.sources.files import materialise

_MAX_PIVOTS = 16
_PAIR_BATCH_SIZE = 1 << 20

# Maps each split cell to its pivots' node ids and unit vectors.
type _Pivots = dict[str, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors whose double-precision cosine similarity is at least ``threshold``.

    ``cell_size`` limits the number of vectors per tree and doesn't affect the result.
    Null, empty and zero vectors never match, nor do those with a null or non-finite component.
    Vectors of different dimensions never match each other. Duplicate rows count as separate vectors
    that match each other. A null id is used as a component id only if the group has no other id.
    Other columns are ignored, and empty input gives empty output.
    """

    threshold: float = 0.9
    cell_size: int = 8192
    id_col: str = "vec_id"
    vector_col: str = "embedding"

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return each row's id, ``n_links``, ``component_id`` (minimum connected id) and ``kept``."""
        with eager_shuffle_cleanup(vectors.sparkSession):
            hashed = self._digested(vectors)
            digests = materialise(hashed.drop("vector"), "digests")
            unique_vectors = _group_by_direction(hashed)
            link_stats = self._traverse(
                unique_vectors, _count_links, "node long, near long, root long"
            )
            neighbor_counts = link_stats.groupBy("node").agg(
                F.sum("near").alias("near")
            )
            edges = (
                link_stats.where("root IS NOT NULL")
                .select("node", "root")
                .toDF("a", "b")
            )
            components = with_component_ids(
                unique_vectors.drop("vector").join(neighbor_counts, "node"), edges
            )
        component_id = nvl("component_id", "id")
        return lookup_join(digests, components, "digest", "left").select(
            col("id").alias(self.id_col),
            zeroifnull(col("near") - 1).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )

    def pairs(self, vectors: DataFrame) -> DataFrame:
        """Return similar pairs ``a < b`` of distinct directions, each identified by its minimum id."""
        with eager_shuffle_cleanup(vectors.sparkSession):
            unique_vectors = _group_by_direction(self._digested(vectors))
            pairs = self._traverse(unique_vectors, _list_links, "a long, b long")
        for side in "ab":
            pairs = lookup_join(
                pairs,
                unique_vectors.select("node", "first_id").toDF(side, f"id_{side}"),
                side,
            )
        return pairs.select(least("id_a", "id_b"), greatest("id_a", "id_b")).toDF(
            "a", "b"
        )

    def _digested(self, vectors: DataFrame) -> DataFrame:
        """Return ``id``, ``vector`` and ``digest``: the unit vector's hash, or null if invalid."""
        df = vectors.select(self.id_col, self.vector_col).toDF("id", "vector")
        if dict(df.dtypes)["vector"] != "array<float>":
            df = df.withColumn("vector", col("vector").cast("array<double>"))
        return df.withColumn("digest", arrow_udf(_hash_vectors, "binary")("vector"))

    def _traverse(
        self, unique_vectors: DataFrame, visitor: Callable, schema: str
    ) -> DataFrame:
        """Build a cover tree per cell and apply ``visitor`` to the candidate tree pairs."""
        members, pairs = self._cells(unique_vectors)
        members = members.select("cell", "node", "vector", "weight", "distance")
        cells = members.repartition(
            parallelism(unique_vectors.sparkSession), "cell"
        ).groupBy("cell")
        trees = cells.applyInArrow(_build_tree, "cell string, value binary")
        return apply_to_pairs(
            trees, pairs, partial(visitor, threshold=self.threshold), schema
        )

    def _cells(self, unique_vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the vectors with their final ``cell``, and the candidate cell pairs (``a``, ``b``).

        Pivots are broadcast so that tasks can recompute cell assignments instead of storing the
        vectors at each level. At the broadcast limits, oversized cells are hash-partitioned instead.
        """
        is_oversized = col("population") > self.cell_size
        num_parts = when(
            is_oversized, ceil(2 * col("population") / self.cell_size)
        ).otherwise(1)
        pivots: _Pivots = {}
        for depth in count():
            members = _assign_cells(unique_vectors, pivots)
            cells = members.groupBy("cell").agg(
                min_by("vector", "distance").alias("centre"),
                F.max("distance").alias("radius"),
                F.count("*").alias("population"),
            )
            cells = cells.withColumns(
                {"centre": _normalize_vector(col("centre")), "parts": num_parts}
            )
            cells = materialise(cells, "cells")
            if depth:
                child_cells = cells.withColumn(
                    "parent", substring_index("cell", "/", depth)
                )
                pairs = materialise(self._descend(pairs, child_cells), "cell-pairs")
            else:
                pairs = cells.select("cell", "cell").toDF("a", "b")
            if cells.where(is_oversized).isEmpty():
                break
            members_with_parts = lookup_join(
                members, cells.select("cell", "parts"), "cell"
            )
            if not _fits_broadcast_limits(pivots, cells.where(is_oversized)):
                members, child_cells = _split_cells(members_with_parts, cells)
                pairs = materialise(self._descend(pairs, child_cells), "cell-pairs")
                break
            pivots = pivots | _sample_pivots(members_with_parts.where("parts > 1"))
        # Only one ordering of each pair is needed. Choosing by hash balances the load across cells.
        return members, pairs.where(xxhash64("a", "b") <= xxhash64("b", "a"))

    def _descend(self, pairs: DataFrame, child_cells: DataFrame) -> DataFrame:
        """Expand cell pairs into child pairs, pruning those too far apart to contain a match."""
        for side in "ab":
            children = child_cells.select("parent", struct("cell", "centre", "radius"))
            pairs = pairs.join(children.toDF(side, f"child_{side}"), side)
        a, b = col("child_a"), col("child_b")
        max_centre_distance = (
            a.radius + b.radius + float(chord_distance(self.threshold)) + TOLERANCE
        )
        candidates = pairs.where(
            _euclidean_distance(a.centre, b.centre) <= max_centre_distance
        )
        return candidates.select(a.cell, b.cell).toDF("a", "b")


def _group_by_direction(df: DataFrame) -> DataFrame:
    """Deduplicate rows with the same direction into one ``node``, weighted by row count."""
    unique_vectors = df.groupBy("digest").agg(
        first("vector"), F.min("id"), F.count("*")
    )
    unique_vectors = unique_vectors.toDF("digest", "vector", "first_id", "weight")
    nodes = unique_vectors.withColumn("node", monotonically_increasing_id())
    return materialise(nodes, "directions").dropna(subset="digest")


def _assign_cells(unique_vectors: DataFrame, pivots: _Pivots) -> DataFrame:
    """Add each vector's ``cell`` (a path rooted at its dimension) and ``distance`` to the pivot."""
    if not pivots:
        root = size("vector").cast("string")
        return unique_vectors.withColumns({"cell": root, "distance": lit(0.0)})
    broadcast_pivots = unique_vectors.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("cell string, distance double")
    def route(vectors: pa.Array, nodes: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return _route_to_leaf_cells(
            vectors, nodes.to_numpy(), tiebreakers.to_numpy(), broadcast_pivots.value
        )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each filter on cell.
    assignment = route.asNondeterministic()("vector", "node", F.hash("digest"))
    return unique_vectors.withColumn("place", assignment).select(
        *unique_vectors.columns, "place.*"
    )


def _fits_broadcast_limits(pivots: _Pivots, oversized_cells: DataFrame) -> bool:
    """Check whether the pivots would still fit the broadcast limits after splitting these cells."""
    spark = oversized_cells.sparkSession
    num_pivots = least("parts", lit(_MAX_PIVOTS))
    num_rows, num_bytes = oversized_cells.agg(
        F.sum(num_pivots), F.sum(num_pivots * size("centre") * 8)
    ).first()
    num_rows += sum(len(centres) for _, centres in pivots.values())
    num_bytes += sum(centres.nbytes for _, centres in pivots.values())
    return num_rows <= MAX_BROADCAST_ROWS.get(
        spark
    ) and num_bytes <= MAX_BROADCAST_BYTES.get(spark)


def _sample_pivots(members: DataFrame) -> _Pivots:
    """Sample pivots from each cell deterministically, in digest order."""
    sample_rank = row_number().over(Window.partitionBy("cell").orderBy("digest"))
    sampled = (
        members.withColumn("draw", sample_rank)
        .where((col("draw") <= _MAX_PIVOTS) & (col("draw") <= col("parts")))
        .groupBy("cell")
        .agg(sort_array(collect_list(struct("draw", "node", "vector"))).alias("pivots"))
        .select("cell", "pivots.node", "pivots.vector")
    )
    return {
        cell: (np.array(nodes), _normalize_rows(np.array(vectors)))
        for cell, nodes, vectors in sampled.collect()
    }


def _split_cells(members: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each cell into ``parts`` child cells that inherit its centre and radius."""
    child_path = concat_ws("/", "cell", "part")
    members = members.withColumn("part", pmod(xxhash64("digest"), "parts"))
    cells = cells.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    child_cells = cells.withColumns({"parent": col("cell"), "cell": child_path})
    return members.withColumn("cell", child_path), child_cells


def _sum_of_squares(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def _euclidean_distance(a: Column, b: Column) -> Column:
    return sqrt(_sum_of_squares(zip_with(a, b, lambda x, y: x - y)))


def _normalize_vector(vector: Column) -> Column:
    """L2-normalize the vector, returning null if it can't be normalized."""

    def divide(values: Column, denominator: Column) -> Column:
        return let(
            denominator, lambda divisor: transform(values, lambda x: x / divisor)
        )

    def normalize(values: Column) -> Column:
        # Dividing by the largest component first keeps the squares from overflowing.
        max_abs = array_max(transform(values, F.abs))
        is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
        unit_vector = let(
            divide(values, max_abs), lambda v: divide(v, sqrt(_sum_of_squares(v)))
        )
        return when(is_finite & (max_abs > 0), unit_vector)

    return let(vector.cast("array<double>"), normalize)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize matrix rows like ``_normalize_vector``. Invalid rows become NaN."""
    vectors = vectors.astype(float)
    with np.errstate(invalid="ignore"):
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
    return vectors


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _normalize_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct non-zero dimension."""
    dims = vectors.value_lengths().fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        rows = np.flatnonzero(dims == dim)
        yield rows, _normalize_rows(_to_matrix(vectors.take(rows)))


def _hash_vectors(vectors: pa.Array) -> pa.Array:
    digests = [None] * len(vectors)
    for rows, unit_vectors in _normalize_by_dimension(vectors):
        is_valid = ~np.isnan(unit_vectors).any(axis=1)
        for row, unit_vector in zip(rows[is_valid].tolist(), unit_vectors[is_valid]):
            digests[row] = hashlib.blake2b(unit_vector, digest_size=16).digest()
    return pa.array(digests, pa.binary())


def _route_to_leaf_cells(
    vectors: pa.Array, nodes: np.ndarray, tiebreakers: np.ndarray, pivots: _Pivots
) -> pa.Array:
    """Route each vector to a leaf cell by nearest pivot, resolving ties with ``tiebreakers``."""
    cells = np.empty(len(vectors), object)
    distances = np.zeros(len(vectors))
    stack = [
        (str(unit_vectors.shape[1]), rows, unit_vectors)
        for rows, unit_vectors in _normalize_by_dimension(vectors)
    ]
    while stack:
        cell, rows, unit_vectors = stack.pop()
        if cell not in pivots:
            cells[rows] = cell
            continue
        pivot_nodes, centres = pivots[cell]
        # Avoid a matrix product: its rounding varies by batch, and every pass must assign the same cells.
        sq_distances = np.stack(
            [np.square(unit_vectors - centre).sum(axis=1) for centre in centres], axis=1
        )
        sq_distances[nodes[rows, None] == pivot_nodes] = -1
        min_sq_distance = sq_distances.min(axis=1)
        tie_counts = np.cumsum(sq_distances == min_sq_distance[:, None], axis=1)
        nearest = (
            tie_counts > (tiebreakers[rows] % tie_counts[:, -1])[:, None]
        ).argmax(axis=1)
        distances[rows] = np.sqrt(min_sq_distance.clip(0))
        for child in np.unique(nearest):
            stack.append(
                (
                    f"{cell}/{child}",
                    rows[nearest == child],
                    unit_vectors[nearest == child],
                )
            )
    fields = {"cell": pa.array(cells, pa.string()), "distance": distances}
    return pa.record_batch(fields).to_struct_array()


def _build_tree(cell: pa.Table) -> pa.Table:
    """Build and serialize a cell's cover tree, storing the unnormalized vectors as its points."""
    cell = cell.sort_by([("distance", "ascending"), ("node", "ascending")])
    vectors = _to_matrix(cell["vector"].combine_chunks())
    tree = CoverTree.build(
        _normalize_rows(vectors), np.arange(len(cell)), cell["weight"].to_numpy()
    )
    tree = replace(
        tree, points=vectors[tree.ids], ids=cell["node"].to_numpy()[tree.ids]
    )
    return pa.table({"cell": cell["cell"][:1], "value": [tree.to_bytes()]})


def _load_tile_trees(
    tile: Iterator[pa.RecordBatch],
) -> tuple[list[CoverTree], list[tuple[int, int]]]:
    """Deserialize a tile's trees and return them with the index pairs to traverse."""
    trees, index_by_cell, pairs = [], {}, []
    for batch in tile:
        for cell, value, partners in zip(
            batch["cell"], batch["value"], batch["partners"]
        ):
            index_by_cell[cell.as_py()] = len(trees)
            pairs += ((len(trees), partner) for partner in partners.as_py())
            tree = CoverTree.from_bytes(value.as_py())
            trees.append(replace(tree, points=_normalize_rows(tree.points)))
    return trees, [(index, index_by_cell[partner]) for index, partner in pairs]


def _count_links(
    tile: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield weighted neighbor counts (``near``, self included) and a spanning forest of the links."""
    trees, pairs = _load_tile_trees(tile)
    ids = np.concatenate([tree.ids for tree in trees])
    neighbor_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    indices_by_tree = np.split(
        np.arange(len(ids)), np.cumsum([len(tree.ids) for tree in trees])
    )
    for a, b in pairs:
        indices = (
            indices_by_tree[a]
            if a == b
            else np.concatenate([indices_by_tree[a], indices_by_tree[b]])
        )
        weights, local_roots = _aggregate_neighbors(trees[a], trees[b], threshold)
        if weights.any():
            neighbor_counts[indices] += weights
            roots = merge_roots(roots, spanning_forest_edges(indices, local_roots))
    root_ids = pa.array(ids[roots], mask=ids[roots] == ids)
    yield pa.record_batch(
        {"node": ids, "near": neighbor_counts, "root": root_ids}
    ).filter(neighbor_counts > 0)


def _aggregate_neighbors(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total neighbor weight and component root of each point in both trees.

    Accepted nodes are never expanded into point pairs, so a dense duplicate cluster takes linear time.
    """
    trees = [left] if left is right else [left, right]
    prefix_sums = np.cumsum(np.concatenate([[0], *(tree.weights for tree in trees)]))
    num_points = len(prefix_sums) - 1
    # Use difference arrays, so that updating a range of points only touches its two endpoints.
    weight_diffs, chain_diffs = np.zeros((2, num_points + 1), np.int64)
    roots = np.arange(num_points)
    for a, b in find_similar_node_pairs(left, right, threshold):
        starts = np.stack([left.start[a], right.start[b] + num_points - len(right.ids)])
        ends = starts + np.stack([left.size[a], right.size[b]])
        neighbor_weights = (prefix_sums[ends] - prefix_sums[starts])[::-1][: len(trees)]
        np.add.at(weight_diffs, starts[: len(trees)], neighbor_weights)
        np.add.at(weight_diffs, ends[: len(trees)], -neighbor_weights)
        np.add.at(chain_diffs, starts, 1)
        np.add.at(chain_diffs, ends - 1, -1)
        roots = merge_roots(roots, starts)
    linked_to_next = np.flatnonzero(np.cumsum(chain_diffs))
    return np.cumsum(weight_diffs)[:-1], merge_roots(
        roots, np.stack([linked_to_next, linked_to_next + 1])
    )


def _list_links(
    tile: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    trees, tree_pairs = _load_tile_trees(tile)
    for left, right in ((trees[i], trees[j]) for i, j in tree_pairs):
        for a, b in find_similar_node_pairs(left, right, threshold):
            left_points = concat_ranges(left.start[a], left.size[a])
            right_nodes = np.repeat(b, left.size[a])
            for chunk in slice_by_size(right.size[right_nodes], _PAIR_BATCH_SIZE):
                starts = right.start[right_nodes[chunk]]
                sizes = right.size[right_nodes[chunk]]
                left_indices = np.repeat(left_points[chunk], sizes)
                right_indices = concat_ranges(starts, sizes)
                pairs = pa.record_batch(
                    {"a": left.ids[left_indices], "b": right.ids[right_indices]}
                )
                yield (
                    pairs.filter(left_indices < right_indices)
                    if left is right
                    else pairs
                )
