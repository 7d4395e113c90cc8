"""Test cover-tree embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tests.llm.corpus import collect_sorted, expected_component_ids
from tests.llm.disk import get_working_file_sizes
from tests.support import collect_rows
from wiredesk.llm.cover_tree import CoverTree, find_similar_node_pairs
from wiredesk.llm.embedding_dedup import EmbeddingDedup
from wiredesk.session import MAX_BROADCAST_ROWS, MIN_WAVE_BYTES, overridden

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def generate_embeddings(count, dimensions):
    """Generate random vectors, a tight cluster, a cluster around the threshold and duplicates."""
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(count, dimensions))
    noise = rng.normal(size=(count // 3, dimensions))
    groups = [
        base_vectors[0] + 0.01 * noise,
        base_vectors[1] + 0.33 * noise,
        base_vectors[:9],
    ]
    return rng.permutation(np.vstack([base_vectors, *groups]))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_finds_each_similar_pair_once(dimensions):
    points = l2_normalize(generate_embeddings(600, dimensions))
    tree = CoverTree.build(points, np.arange(len(points)), np.ones(len(points), int))
    match_counts = np.zeros((len(points),) * 2, int)
    num_node_pairs = 0
    node_slices = [
        slice(start, start + size) for start, size in zip(tree.start, tree.size)
    ]
    for batch in find_similar_node_pairs(tree, tree, 0.9):
        for a, b in zip(*batch):
            match_counts[node_slices[a], node_slices[b]] += 1
            num_node_pairs += 1
    assert np.array_equal(match_counts, tree.points @ tree.points.T >= 0.9)
    assert num_node_pairs < match_counts.sum() - 30_000


@pytest.mark.parametrize(("dimensions", "cell_size"), [(3, 12), (16, 8192)])
def test_groups_match_brute_force(spark, dimensions, cell_size):
    vectors = generate_embeddings(90, dimensions)
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = collect_sorted(
        EmbeddingDedup(cell_size=cell_size).groups(vectors_df), "vec_id"
    )
    assert [row.n_links for row in actual] == list(is_similar.sum(axis=1) - 1)
    assert [row.component_id for row in actual] == expected_component_ids(
        len(is_similar), np.argwhere(is_similar)
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_disk_usage_is_proportional_to_input_when_no_cell_pairs_are_pruned(
    spark, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(3000, 256)).astype(np.float32)
    vectors[1500:] = vectors[:1500] + 0.48 * vectors[1500:]
    is_similar = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.9
    )
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), VECTOR_SCHEMA.replace("double", "float")
    )
    original_write = DataFrameWriter.parquet
    disk_usage = []

    def write_and_measure(*args):
        original_write(*args)
        disk_usage.append(
            sum(
                size
                for path, size in get_working_file_sizes(spark).items()
                if path not in existing_files
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    with overridden(spark, {MIN_WAVE_BYTES.key: "1"}):
        existing_files = get_working_file_sizes(spark)
        actual = collect_sorted(
            EmbeddingDedup(cell_size=400).groups(vectors_df), "vec_id"
        )
    assert [row.n_links for row in actual] == list(is_similar.sum(axis=1) - 1)
    assert [row.component_id for row in actual] == list(is_similar.argmax(axis=1))
    assert max(disk_usage) < 4 * vectors.nbytes


def test_hash_partitioned_cells_preserve_all_similar_pairs(spark):
    vectors = generate_embeddings(150, 4)
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    with overridden(spark, {MAX_BROADCAST_ROWS.key: "16"}):
        actual = collect_sorted(
            EmbeddingDedup(cell_size=10).groups(vectors_df), "vec_id"
        )
    assert [row.n_links for row in actual] == list(is_similar.sum(axis=1) - 1)
    assert [row.component_id for row in actual] == expected_component_ids(
        len(is_similar), np.argwhere(is_similar)
    )


def test_cosine_similarity_near_threshold_uses_double_precision():
    rng = np.random.default_rng(0)
    base, orthogonal = np.linalg.qr(rng.normal(size=(400, 20, 2)))[0].transpose(2, 0, 1)
    cosines = 0.9 + np.resize([1e-12, -1e-12], (400, 1))
    rotated = cosines * base + np.sqrt(1 - cosines**2) * orthogonal
    left, right = (
        CoverTree.build(
            np.pad(points, [(0, 0), (0, 44)]), np.arange(400), np.ones(400, int)
        )
        for points in (base, rotated)
    )
    left_nodes, right_nodes = np.hstack(list(find_similar_node_pairs(left, right, 0.9)))
    actual = sorted(
        zip(left.ids[left.start[left_nodes]], right.ids[right.start[right_nodes]])
    )
    assert actual == [(n, n) for n in range(0, 400, 2)]


def test_pairs_match_brute_force(spark):
    vectors = np.unique(generate_embeddings(60, 8), axis=0)
    is_similar = np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9, 1)
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    pairs_df = EmbeddingDedup(cell_size=70).pairs(vectors_df)
    assert collect_rows(pairs_df) == list(map(tuple, np.argwhere(is_similar)))


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1e300, 0.0]),
        (20, [1e300, 0.0]),
        (21, [1e-300, 1e-302]),
        (22, [1.0, 0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [(None, [2.0, 0.0]), *enumerate(invalid_vectors), *rows], VECTOR_SCHEMA
    )
    assert collect_rows(
        EmbeddingDedup().groups(vectors_df.withColumn("n_links", lit("clash")))
    ) == [
        (None, 3, 20, False),
        *[(n, 0, n, True) for n in range(len(invalid_vectors))],
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False), (22, 0, 22, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        EmbeddingDedup().groups(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )
