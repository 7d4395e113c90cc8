"""Cover trees over unit vectors, with a dual-tree traversal that finds all similar pairs.

A node's children cover its points within half its level's radius and are separated by more than
that distance. A node shares its centre with its first child (Beygelzimer, Kakade and Langford, 2006).
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from wiredesk.llm.arrays import concat_ranges

# Distances computed from dot products lose precision near zero, so bounds include this margin.
TOLERANCE = 1e-6
_LEAF_SIZE = 16
_COMPARISON_BATCH_SIZE = 1 << 18
_OUTLINED_SHARE = 0.36
# Approximate cost of computing one cosine individually, relative to one in a matrix product.
_SINGLE_NODE_COST = 64


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree over ``points``, with their ``ids`` and ``weights``.

    Node n covers ``size[n]`` contiguous points starting at its centre, ``start[n]``, all within
    ``radius[n]``. Its ``fan[n]`` children are contiguous nodes starting at ``child[n]``. Node 0 is
    the root. A single-point node is its own child.
    """

    points: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    fan: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, ids: np.ndarray, weights: np.ndarray
    ) -> "CoverTree":
        """Build the tree top-down, using the first point as the root's centre."""
        order = np.arange(len(points))
        ranges = [(0, len(points))]
        nodes = []
        for node_id, (start, size) in enumerate(ranges):
            if size == 1:
                nodes.append((start, 1, 0.0, node_id, 1))
                continue
            members = order[start : start + size]
            radius = chord_distance((points[members] @ points[members[0]]).min())
            assignments = np.arange(size)
            if size > _LEAF_SIZE and radius > TOLERANCE:
                assignments = _greedy_cover(
                    points[members], 2.0 ** math.ceil(math.log2(radius)) / 2
                )
            members[:] = members[np.argsort(assignments, kind="stable")]
            sizes = np.unique(assignments, return_counts=True)[1]
            nodes.append((start, size, radius + TOLERANCE, len(ranges), len(sizes)))
            ranges += zip((start + np.cumsum(sizes) - sizes).tolist(), sizes.tolist())
        return cls(
            points[order], ids[order], weights[order], *map(np.array, zip(*nodes))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree as an ``.npz`` archive."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @cached_property
    def outlines(self) -> np.ndarray:
        """A float32 sketch of each point: its leading components and the norm of the rest.

        By the Cauchy-Schwarz inequality, two sketches' dot product is an upper bound on the cosine.
        """
        head, tail = np.hsplit(
            self.points, [int(self.points.shape[1] * _OUTLINED_SHARE)]
        )
        return np.column_stack([head, np.linalg.norm(tail, axis=1)]).astype(np.float32)

    def opened(self, nodes: np.ndarray, max_distance: float) -> np.ndarray:
        """Expand nodes into their children. Children with few points and a radius over
        ``max_distance`` are expanded recursively, as their bounds prune too little to be worthwhile.
        """
        children = concat_ranges(self.child[nodes], self.fan[nodes])
        should_expand = (self.size[children] <= _LEAF_SIZE) & (
            self.radius[children] > max_distance
        )
        if not should_expand.any():
            return children
        return np.concatenate(
            [
                children[~should_expand],
                self.opened(children[should_expand], max_distance),
            ]
        )


def chord_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.clip(2 - 2 * cosine, 0, 4))


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs whose point pairs all have cosine similarity >= ``threshold``.

    Each matching point pair belongs to exactly one node pair. Covering radii are used to prune
    distant node pairs and to accept close ones without expanding them. For a self-join
    (``left is right``), pairs are emitted in both directions and each point is paired with itself.
    """
    max_distance = chord_distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        left_nodes = left.opened(left_nodes, max_distance)
        right_nodes = right.opened(right_nodes, max_distance)
        for a, b, cosine in _find_candidate_pairs(
            left, left_nodes, right, right_nodes, max_distance
        ):
            is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
            is_similar = (cosine >= threshold) | ((left is right) & (a == b))
            all_in_range = (
                chord_distance(cosine) + left.radius[a] + right.radius[b]
                <= max_distance
            )
            accepted = np.where(is_leaf_pair, is_similar, all_in_range)
            if accepted.any():
                yield a[accepted], b[accepted]
            should_expand = ~accepted & ~is_leaf_pair
            # Group unresolved pairs by their larger node to keep the matrix products large.
            by_left = should_expand & (left.size[a] >= right.size[b])
            by_right = should_expand & ~by_left
            stack += _group_partners_by_node(a[by_left], b[by_left])
            stack += (
                pair[::-1] for pair in _group_partners_by_node(b[by_right], a[by_right])
            )


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre, greedily taking the first uncovered point as the next centre."""
    assignments = np.full(len(points), -1)
    for centre in range(len(points)):
        if assignments[centre] < 0:
            remaining = assignments[centre:]
            remaining[
                (remaining < 0) & (points[centre:] @ points[centre] > 1 - radius**2 / 2)
            ] = centre
            remaining[0] = centre
    return assignments if assignments.any() else np.arange(len(points))


def _find_candidate_pairs(
    left: CoverTree,
    left_nodes: np.ndarray,
    right: CoverTree,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield node pairs with centres within ``max_distance`` plus both radii, and their cosines."""
    reach = right.radius[right_nodes] + max_distance + TOLERANCE
    columns = right.start[right_nodes]
    sketches = np.ascontiguousarray(right.outlines[columns].T)
    centres = None
    rounding_error = (len(sketches) + 4) * float(np.finfo(np.float32).eps)
    batch_size = max(1, _COMPARISON_BATCH_SIZE // len(right_nodes))
    candidates = []
    for offset in range(0, len(left_nodes), batch_size):
        batch = left_nodes[offset : offset + batch_size]
        rows = left.start[batch]
        radii = left.radius[batch]
        # Prefilter cheaply with sketches. Fall back to full vectors if too many pairs remain.
        if centres is None:
            flat_indices = _indices_in_range(
                left.outlines[rows] @ sketches, radii, reach, rounding_error
            )
            if len(flat_indices) * _SINGLE_NODE_COST > len(batch) * len(right_nodes):
                centres = right.points[columns].T
        if centres is None:
            a, b = np.divmod(flat_indices, len(right_nodes))
            cosines = np.einsum(
                "pd,pd->p", left.points[rows[a]], right.points[columns[b]]
            )
            in_range = cosines >= 1 - (radii[a] + reach[b]) ** 2 / 2
            candidates.append(
                (batch[a[in_range]], right_nodes[b[in_range]], cosines[in_range])
            )
        else:
            cosines = left.points[rows] @ centres
            a, b = np.divmod(_indices_in_range(cosines, radii, reach), len(right_nodes))
            candidates.append((batch[a], right_nodes[b], cosines[a, b]))
        if (
            offset + batch_size >= len(left_nodes)
            or sum(len(a) for a, _, _ in candidates) >= _COMPARISON_BATCH_SIZE
        ):
            yield tuple(map(np.concatenate, zip(*candidates)))
            candidates = []


def _indices_in_range(
    cosines: np.ndarray,
    radii: np.ndarray,
    reach: np.ndarray,
    rounding_error: float = 0.0,
) -> np.ndarray:
    """Return the flat indices where the distance is at most ``radii[row] + reach[column]``."""
    in_range = cosines >= (1 - rounding_error - reach**2 / 2).astype(cosines.dtype)
    nonzero_rows = np.flatnonzero(radii)
    if nonzero_rows.size:
        in_range[nonzero_rows] = (
            cosines[nonzero_rows]
            >= 1 - rounding_error - (radii[nonzero_rows, None] + reach) ** 2 / 2
        )
    return np.flatnonzero(in_range)


def _group_partners_by_node(
    nodes: np.ndarray, partners: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group pairs by node, returning each node as a one-element array with all its partners."""
    if not nodes.size:
        return []
    order = np.argsort(nodes, kind="stable")
    unique_nodes, group_starts = np.unique(nodes[order], return_index=True)
    return list(zip(unique_nodes[:, None], np.split(partners[order], group_starts[1:])))
