"""End-to-end tests for the corpus pipeline. All PII is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wiredesk.sources.files import materialise


@pytest.fixture(scope="module")
def stages(spark):
    """Return each stage's output rows for a corpus that exercises every stage."""
    clean_texts = [generate_text(seed, 300) for seed in range(29)] + [
        generate_text(29, 20_000)
    ]
    clean_texts[3] += " Write to jo.doe@example.com today."
    texts = [
        *clean_texts,
        clean_texts[5],
        clean_texts[29] + " End.",
        generate_text(40, 300).upper(),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).withColumn(
        "source", when(col("doc_id") < 10, "small")
    )
    conflicting_columns = [
        "kept",
        "key",
        "row",
        "shard",
        "size",
        "pii",
        "token_ids",
        "original",
        "document",
    ]
    docs = docs.union(docs.where("doc_id = 7")).withColumns(
        dict.fromkeys(conflicting_columns, lit("own"))
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, ""), name)
        results[name] = docs.collect()
    return results


def test_removes_low_quality_documents_then_near_duplicates(stages):
    assert sorted(row.doc_id for row in stages["quality_rules"]) == sorted(
        [*range(32), 7]
    )
    assert sorted(row.doc_id for row in stages["simhash_near_dedup"]) == list(range(30))


def test_only_pii_is_masked(stages):
    (masked_row,) = set(stages["pii_masking"]) - set(stages["simhash_near_dedup"])
    assert masked_row.text == generate_text(3, 300) + " Write to [EMAIL] today."
    assert masked_row.n_chars == len(masked_row.text)


def test_source_mixing_upsamples_whole_documents_and_all_are_encoded(stages):
    copy_counts = Counter(row.doc_id for row in stages["source_mixing"])
    assert [copy_counts[doc_id] for doc_id in range(10)] == [3] * 10
    assert set(stages["source_mixing"]) <= set(stages["pii_masking"])
    assert Counter(row.doc_id for row in stages["bpe_encoding"]) == copy_counts
    assert all(row.round_trips and row.n_tokens > 300 for row in stages["bpe_encoding"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
