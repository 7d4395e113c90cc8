"""Test exact unigram counts, probability normalisation and score gains on held-out data."""

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.llm.disk import get_working_file_sizes
from tests.support import get_physical_plan
from wiredesk.llm import lm_scoring, plans, rare_words
from wiredesk.llm.lm_scoring import LanguageModel
from wiredesk.llm.log_bilinear import LogBilinear, Hyperparameters
from wiredesk.session import MAX_BROADCAST_ROWS, overridden

NO_BROADCAST_CONF = {
    MAX_BROADCAST_ROWS.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def tokens(text):
    return [*split_words(lower_ascii(text)), None]


def assert_unigram_scores(scored_rows, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for row, text in zip(scored_rows, texts, strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / total) for c in token_counts)
        )
        assert -math.inf < row.score <= 1e-6


def test_counts_are_exact_for_rare_words(spark, tiny_limits):
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "x" * 100,
        *[generate_text(2)] * 3,
    ]
    texts = [*train_texts, generate_text(3), "never seen " * 50]
    model = LanguageModel.fit(
        documents(spark, train_texts), modelled_words=5, frequent_words=20
    )
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["score", "row", "word"], lit("x"))
    )
    assert_unigram_scores(collect_sorted(model.score(docs)), texts, train_texts)


def test_handles_empty_input_and_duplicate_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b")] * 2, "doc_id long, text string")
    model = LanguageModel.fit(docs.limit(0))
    assert_unigram_scores(model.score(docs).collect(), ["a b"] * 2, [])
    assert model.score(docs.limit(0)).collect() == []


def test_network_learns_word_order_and_stays_normalised():
    rng = np.random.default_rng(0)
    cyclic_ids = np.tile(rng.permutation(11), 3000)
    network = LogBilinear(np.bincount(cyclic_ids), Hyperparameters(batch_tokens=250))
    histories = network.histories(cyclic_ids, np.array([len(cyclic_ids)]))
    assert np.allclose(
        network.log_probabilities(cyclic_ids, histories), -math.log(11), atol=1e-5
    )
    network.train(cyclic_ids, histories, rng)
    assert np.exp(network.log_probabilities(cyclic_ids, histories)).mean() > 0.9
    for history in ([3, 4], [network.padding] * 2):
        log_probs = network.log_probabilities(np.arange(11), np.tile(history, (11, 1)))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_training_step_peak_memory_is_bounded():
    rng = np.random.default_rng(0)
    network = LogBilinear(np.ones(9000, int), Hyperparameters())
    ids = rng.integers(500, size=network.settings.batch_tokens)
    histories = network.histories(ids, np.array([len(ids)]))
    tracemalloc.start()
    try:
        network.train(ids, histories, rng)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 << 20


def test_occurrence_after_one_rare_word_is_shuffled_only_by_context_word_and_class(
    spark,
):
    rng = np.random.default_rng(0)
    phrases = [f"x {rng.bytes(32).hex()} a a" for _ in range(10_000)]
    docs = documents(spark, [" ".join(phrases[n::10]) for n in range(10)])
    model = LanguageModel.fit(documents(spark, ["a a a x", "a"]), frequent_words=2)
    with overridden(
        spark,
        {MAX_BROADCAST_ROWS.key: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        scored_df = model.score(docs)
        existing_files = get_working_file_sizes(spark)
        assert [row.n_known for row in scored_df.collect()] == [3001] * 10
    shuffle_bytes = sum(
        size
        for path, size in get_working_file_sizes(spark).items()
        if path not in existing_files
    )
    assert 2 * 64 < shuffle_bytes / len(phrases) < 3 * 64


def count_shuffle_keys(df):
    return Counter(
        re.findall(r"Arguments: hashpartitioning\((\w+)", get_physical_plan(df))
    )


def test_word_vectors_are_not_shuffled_unless_occurrences_need_more_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(
        rare_words, "_USES_AT_ONCE", 2000 // spark.sparkContext.defaultParallelism
    )
    train_texts = [*EDGE_CASE_TEXTS, generate_text(1, 2000), generate_text(2, 2000)]
    model = LanguageModel.fit(documents(spark, train_texts), frequent_words=8)
    assert spark.catalog.listTables(pattern="wiredesk_*") == []
    texts = [generate_text(1), generate_text(3), *EDGE_CASE_TEXTS]
    null_or_duplicate_id = nullif(col("doc_id") % len(texts), lit(0))
    docs = documents(spark, texts * 2).withColumn("doc_id", null_or_duplicate_id)
    broadcast_df = model.score(docs)
    with overridden(spark, NO_BROADCAST_CONF):
        copartitioned_df = model.score(docs)
        monkeypatch.setattr(rare_words, "_USES_AT_ONCE", 1)
        shuffled_df = model.score(docs)
        assert count_shuffle_keys(copartitioned_df) == {
            "earlier": 1,
            "pmod": 1,
            "row": 2,
        }
        assert count_shuffle_keys(shuffled_df) == {"earlier": 2, "pmod": 1, "row": 2}
        expected, *other_results = (
            sorted(scored_df.collect(), key=lambda row: (str(row.doc_id), row.n_tokens))
            for scored_df in (broadcast_df, copartitioned_df, shuffled_df)
        )
    rows = sorted(
        docs.collect(), key=lambda row: (str(row.doc_id), len(tokens(row.text)))
    )
    assert_unigram_scores(expected, [row.text for row in rows], train_texts)
    for actual in other_results:
        assert list(map(tuple, actual)) == [
            pytest.approx(tuple(row)) for row in expected
        ]


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_rows_of_one_occurrence_are_not_split_across_batches(monkeypatch, size):
    monkeypatch.setattr(rare_words, "_USES_AT_ONCE", 4)
    occurrence = [None, None, b"ids"]
    table = pa.table({"n": [1] + [None] * 30, "window": [None] + occurrence * 10})
    batches = list(rare_words._coalesce_batches(iter(table.to_batches(size))))
    assert pa.Table.from_batches(batches) == table
    assert all(batch["window"][-1].is_valid for batch in batches)
    assert max(map(len, batches)) < 4 + max(size, len(occurrence))


def test_token_counts_are_sorted_by_byte_length_before_shuffle():
    text_batch = pa.record_batch({"text": ["three a to three be é I", ""]})
    (token_counts,) = lm_scoring._count_tokens(iter([text_batch]))
    assert token_counts.to_pydict() == {
        "word": ["", "a", "i", "to", "be", "é", "three"],
        "n": [2, 1, 1, 1, 1, 1, 2],
    }


@pytest.mark.parametrize("options", [{}, {"frequent_words": 20}])
def test_rare_words_in_large_vocabulary_score_higher_in_training_context(
    spark, options
):
    filler = [" ".join(f"w{n}" for n in range(9000))] * 7
    common = ["the house is old", "das haus ist alt"] * 3000
    in_context = [
        "the house is quaint",
        "das haus ist urig",
        "yon house is old",
        "jenes haus ist alt",
    ]
    swapped = [
        "the house is urig",
        "das haus ist quaint",
        "jenes house is old",
        "yon haus ist alt",
    ]
    docs = documents(spark, filler + common + in_context * 6).coalesce(1)
    model = LanguageModel.fit(
        docs, settings=Hyperparameters(batch_tokens=500), **options
    )
    scores = [
        row.score
        for row in collect_sorted(model.score(documents(spark, in_context + swapped)))
    ]
    gains = np.subtract(scores[:4], scores[4:])
    target_gain = gains[:2].sum()
    context_gain = gains[2:].sum()
    assert target_gain > 0.1 and context_gain > 0.1


@pytest.mark.parametrize("limits", ["spark", "tiny_limits"])
def test_scores_with_rare_words_match_normalised_reference_model(
    spark, request, limits
):
    request.getfixturevalue(limits)
    train_texts = [generate_text(n, 40) for n in range(6)]
    model = LanguageModel.fit(documents(spark, train_texts), frequent_words=8, epochs=2)
    network = model.network
    rare_rows = model.rare.table.collect()
    frequent_words = model.vocabulary.words.to_pylist()
    words = [*frequent_words, *(row.word for row in rare_rows)]
    assert sorted(words) == sorted(
        {token or "" for text in train_texts for token in tokens(text)}
    )
    context_vectors = {
        row.word: np.frombuffer(row.context, np.float16) for row in rare_rows
    }
    target_vectors = np.array(
        [np.frombuffer(row.target, np.float16) for row in rare_rows]
    )
    counts = np.array([row.n + 1 for row in rare_rows])
    ids = np.arange(network.padding)

    def score_brute_force(text):
        history = [network.padding] * 2
        context_offsets = [np.zeros(16)] * 2
        log_prob = 0
        for word in (token or "" for token in tokens(text)):
            inputs = np.tile(history, (len(ids), 1)), np.tile(
                context_offsets, (len(ids), 1, 1)
            )
            rare_prob, *probs = np.exp(network.log_probabilities(ids, *inputs))
            weights = counts * np.exp(target_vectors @ network.predict(*inputs)[0])
            oov_prob = rare_prob / (counts.sum() + 1)
            probs += [*((rare_prob - oov_prob) * weights / weights.sum()), oov_prob]
            assert sum(probs) == pytest.approx(1, abs=1e-5)
            log_prob += math.log10(probs[words.index(word) if word in words else -1])
            history = [
                frequent_words.index(word) + 1 if word in frequent_words else 0,
                history[0],
            ]
            context_offsets = [
                context_vectors.get(word, np.zeros(16)),
                context_offsets[0],
            ]
        return log_prob

    texts = [
        *train_texts,
        generate_text(9, 40),
        "",
        f"{words[-1]} unheard {words[-1]} " * 20,
    ]
    actual = [row.score for row in collect_sorted(model.score(documents(spark, texts)))]
    assert actual == pytest.approx(
        [score_brute_force(text) for text in texts], rel=1e-5
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = collect_sorted(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    actual = collect_sorted(plans.language_model_scores(spark, sample_dir))
    is_held_out = [zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs]
    train_texts = [doc.text for doc, held_out in zip(docs, is_held_out) if not held_out]
    assert [row.held_out for row in actual] == is_held_out
    assert {row.train_tokens for row in actual} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert_unigram_scores(actual, [doc.text for doc in docs], train_texts)
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9
