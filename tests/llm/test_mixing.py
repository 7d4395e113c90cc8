"""Test source mixing against hand-computed targets and check its invariants."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import collect_sorted
from tests.support import collect_rows
from wiredesk.llm import mixing, plans
from wiredesk.llm.mixing import Mixer
from wiredesk.session import overridden

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"


def test_redistributes_excess_budget_from_capped_sources(spark, tmp_path):
    rng = random.Random(8)
    sizes = {"B": [10] * 5, "a": [2, 18] * 15, "é": [5, 25] * 60, None: [0, 10] * 50}
    rows = [
        (source, "w " * n if n else None)
        for source, word_counts in sizes.items()
        for n in word_counts
    ]
    rng.shuffle(rows)
    docs = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted(plans.source_mix(spark, str(tmp_path)))
    # B is capped at 150 of the 2650-word budget. The rest is split 2:1:5, which takes the null
    # source to its cap of 1500. The remainder is split 2:1 between the other two sources.
    for source, target in {"B": 150, "a": 2000 / 3, "é": 1000 / 3, None: 1500}.items():
        source_rows = [
            row
            for row, input_row in zip(actual, rows, strict=True)
            if input_row[0] == source
        ]
        assert {row.source_size for row in source_rows} == {sum(sizes[source])}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(sizes[source]) / 2
        )
        copy_counts = {row.taken / row.size for row in source_rows if row.size}
        assert copy_counts <= {0, 1, 2, 3} and max(copy_counts) - min(copy_counts) <= 1


def test_shards_are_balanced_disjoint_interleaved_and_independent_of_partitioning(
    spark, monkeypatch
):
    docs = spark.createDataFrame(
        [(n, "ab"[n % 2], "one block") for n in range(700)], DOCUMENT_SCHEMA
    )
    docs = docs.withColumns(dict.fromkeys(["shard", "key", "size"], lit("own")))
    weights_df = spark.createDataFrame([("a", 3.0), ("b", 1.0)], WEIGHT_SCHEMA)
    mixer = Mixer(block_words=2, shard_blocks=100)
    mixed_rows = mixer.mix(docs, weights_df).collect()
    assert Counter(row.shard for row in mixed_rows) == dict.fromkeys(range(7), 100)
    assert len({(row.document.doc_id, row.epoch) for row in mixed_rows}) == 700
    source_b_counts = Counter(
        row.shard for row in mixed_rows if row.document.source == "b"
    )
    assert source_b_counts.total() == 175 and all(
        12 <= source_b_counts[shard] <= 38 for shard in range(7)
    )
    assert (
        sum(
            a.document.source != b.document.source
            for a, b in zip(mixed_rows, mixed_rows[1:])
        )
        > 200
    )

    monkeypatch.setattr(mixing, "_LEVELS_PER_SHUFFLE", 1)
    with overridden(spark, {"spark.sql.shuffle.partitions": "19"}):
        repartitioned_rows = mixer.mix(docs.repartition(3), weights_df).collect()
    assert sorted(repartitioned_rows, key=lambda row: row.shard) == sorted(
        mixed_rows, key=lambda row: row.shard
    )


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_block_order_is_a_key_dependent_permutation(spark, size):
    permutations = [
        mixing._permute_index(col("id"), lit(size), lit(key)) for key in (1, 2)
    ]
    first, second = zip(*spark.range(size).select(*permutations).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert sum(a in (b, index) for index, (a, b) in enumerate(zip(first, second))) < 10


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    rows = [
        *[(1, "a", "x y")] * 2,
        (None, "a", "z"),
        (2, "a", ""),
        (3, "b", "w " * 10**5),
    ]
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", None), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    mixed_df = Mixer().mix(spark.createDataFrame(rows, DOCUMENT_SCHEMA), weights_df)
    assert collect_rows(mixed_df, "document.doc_id") == [(None,)] * 3 + [(1,)] * 6


@pytest.mark.parametrize("shared_id", [None, 7])
def test_texts_with_same_id_are_sampled_individually(spark, shared_id):
    rows = [(shared_id, "ab"[n % 2], f"text {n}") for n in range(200)]
    weights_df = spark.createDataFrame([("a", 3.0), ("b", 1.0)], WEIGHT_SCHEMA)
    mixed_df = Mixer().mix(spark.createDataFrame(rows, DOCUMENT_SCHEMA), weights_df)
    assert collect_rows(mixed_df.groupBy("document.source").count()) == [
        ("a", 150),
        ("b", 50),
    ]


def test_report_includes_every_input_row_with_its_size(spark):
    rows = [*[(1, "a", "x y")] * 2, (1, "a", "z"), (2, "a", None)]
    weights_df = spark.createDataFrame([("a", 1.0)], WEIGHT_SCHEMA)
    report_df = (
        Mixer(budget=2.0)
        .plan(spark.createDataFrame(rows, DOCUMENT_SCHEMA), weights_df)
        .report()
    )
    assert collect_rows(report_df, "id", "size", "taken") == [
        (1, 1, 2),
        (1, 2, 4),
        (1, 2, 4),
        (2, 0, 0),
    ]
