"""Test that byte-level BPE matches tiktoken and round-trips losslessly."""

import random
from hashlib import sha256
from itertools import product

import tiktoken
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from wiredesk.llm import bpe, plans
from wiredesk.llm.bpe import SPLIT_PATTERN, Tokenizer

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def expected_ids(tokenizer, texts):
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return [reference_encoding.encode_ordinary(text or "") for text in texts]


def assert_equals_tiktoken(spark, tokenizer, texts):
    docs = documents(spark, texts).withColumn("token_ids", lit("clash"))
    actual = collect_sorted(tokenizer.decode(tokenizer.encode(docs)))
    assert [row.token_ids for row in actual] == expected_ids(tokenizer, texts)
    assert [row.decoded for row in actual] == [(text or "").encode() for text in texts]


def test_matches_tiktoken_on_edge_case_and_long_texts(spark):
    rng = random.Random(6)
    fragments = [*"ab' \n\t\x1c\x85\xa0²٣é中📰=", "'ll", "  ", "<|endoftext|>", "12"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(100)]
    long_words = [
        "b" + "a" * 100_001,
        " " * 5000 + "x",
        "中" * 3000,
        generate_text(1, 200).replace(" ", ""),
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *long_words, generate_text(2, 50_000)]
    assert_equals_tiktoken(spark, plans.default_tokenizer(spark), texts)


def test_matches_tiktoken_with_arbitrary_ranks_and_cache_overflow(spark, monkeypatch):
    monkeypatch.setattr(bpe, "_SLICE_BYTES", 2000)
    monkeypatch.setattr(bpe, "_SLICE_ROWS", 300)
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 30)
    rng = random.Random(7)
    merged_tokens = [
        bytes(token) for size in (2, 3, 4) for token in product(b"ab", repeat=size)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(BYTE_TOKENS + rng.sample(merged_tokens, 22))
    }
    texts = ["".join(rng.choices("aab", k=size % 90)) for size in range(180)]
    assert_equals_tiktoken(spark, Tokenizer(ranks), texts)


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark):
    tokenizer = Tokenizer({token: rank for rank, token in enumerate(BYTE_TOKENS)})
    rows = enumerate([[104, 105], [104, 999], [None], [], None])
    ids_df = spark.createDataFrame(rows, "doc_id long, token_ids array<long>").coalesce(
        1
    )
    assert [row.decoded for row in collect_sorted(tokenizer.decode(ids_df))] == [
        b"hi",
        None,
        None,
        b"",
        b"",
    ]
    assert tokenizer.encode(documents(spark, [])).collect() == []


def test_token_round_trip_returns_expected_counts_and_hashes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        row.text
        for row in collect_sorted(spark.read.parquet(f"{data_dir}/documents.parquet"))
    ]
    expected = [
        (
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (" ".join(map(str, ids)), text)
            ),
        )
        for text, ids in zip(texts, expected_ids(plans.default_tokenizer(spark), texts))
    ]
    assert [
        row[1:] for row in collect_sorted(plans.token_round_trip(spark, data_dir))
    ] == expected
