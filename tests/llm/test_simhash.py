"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    lower_ascii,
    generate_text,
    expected_component_ids,
    split_words,
)
from tests.support import collect_rows
from wiredesk.llm import plans
from wiredesk.llm.simhash import SimHash, build_block_masks


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def texts():
    """Return edge-case texts and chains of near-duplicates built by successive small edits."""
    rng, near_duplicates = random.Random(4), []
    for seed in range(4):
        words = generate_text(seed, 400).split()
        for step in range(25):
            words[rng.randrange(len(words))] = f"Edit{step}"
            near_duplicates.append(" ".join(words))
    rng.shuffle(near_duplicates)
    return [
        *EDGE_CASE_TEXTS,
        generate_text(9, 70_000),
        *near_duplicates,
        *near_duplicates[:1] * 40,
    ]


@pytest.fixture(scope="module")
def expected(texts):
    fingerprints = list(map(fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = expected_component_ids(len(texts), similar_pairs)
    assert len(set(components)) < len(set(fingerprints)) - 30
    return list(zip(fingerprints, components))


def test_plan_matches_brute_force(spark, texts, expected, tmp_path):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted(plans.simhash_groups(spark, str(tmp_path)))
    assert [row[1:] for row in actual] == [
        (f"{bits:016x}", component_id) for bits, component_id in expected
    ]


def test_splitting_oversized_buckets_preserves_components(
    spark, texts, expected, tiny_limits
):
    actual = collect_sorted(SimHash(chunk_size=2).groups(documents(spark, texts)))
    assert [(row.fingerprint % 2**64, row.component_id) for row in actual] == expected


@pytest.mark.parametrize("count", [0, 10**7, 10**10, 10**13])
def test_similar_fingerprints_share_a_blocking_key_at_any_corpus_size(count):
    rng = random.Random(count)
    masks = build_block_masks(4, count)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_deduplicate_keeps_one_row_per_group(spark):
    rows = [(1, "a"), (1, "a"), (2, "A"), (2, "b"), (None, "c"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "key", lit(0)
    )
    expected_rows = [(None, "c", 0), (1, "a", 0), (2, "b", 0), (3, None, 0)]
    assert collect_rows(SimHash().deduplicate(docs)) == expected_rows
