"""Test quality rules against a pure-Python implementation and human labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    collect_sorted,
    documents,
    generate_text,
    split_words,
)
from tests.llm.disk import get_working_file_sizes
from tests.support import get_physical_plan
from wiredesk.llm import plans, quality
from wiredesk.llm.quality import QualityRules, jensen_shannon_distance

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def test_counts_match_pure_python(spark):
    rng = random.Random(5)
    fragments = ["a ", "b ", "A ", "é#\n", "\n", " \r\n", "<|>\t"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(80)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 40_000) + generate_text(1, 600)]
    verdicts_df = QualityRules().judge(
        documents(spark, texts).withColumn("kept", lit("clash"))
    )
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(verdicts_df))
    for text, row in zip(texts, collect_sorted(verdicts_df), strict=True):
        assert [row[name] for name in COUNT_COLUMNS] == counted(text)
        assert row.kept is False or (row.kept is True and not row.base_failed)


def test_common_word_counts_match_whole_words_only(spark):
    words = "the the then he é, t heé, the x".split()
    rows = [(words, ["the", "é,", "unused"]), ([], ["the"]), (words, None)]
    df = spark.createDataFrame(rows, "words array<string>, common array<string>")
    counts_df = df.select(quality._count_common_words(col("words"), col("common")))
    assert [row[0] for row in counts_df.collect()] == [[3, 1, 0, 5], [0, 0], None]


def test_word_references_match_pure_python(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 60) for seed in range(20))]
    doc_freq = Counter(word for text in texts for word in set(split_words(text)))
    term_freq = Counter(word for text in texts for word in split_words(text))
    common_words = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:24]
    (reference,) = QualityRules().references(documents(spark, texts)).collect()
    counts = [term_freq[word] for word in common_words]
    assert (reference.common, reference.usage) == (
        common_words,
        [*counts, term_freq.total() - sum(counts)],
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"_WORD_BUCKETS": 16},
        {"_MAX_CANDIDATE_BUCKETS": 4},
        {"_MAX_SCREENED_LANGUAGES": 1},
    ],
)
def test_candidate_pruning_does_not_change_references(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(quality, name, value)
    corpus = {
        "odd": [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *(generate_text(seed, 30) for seed in range(20)),
        ],
        "long words lead": ["everywhere always a b c"] * 3
        + ["everywhere always " + "z " * 99],
        "tied at the bar": ["x y z aardvark"] * 2 + ["x y q"],
        "no short words": ["alpha beta gamma delta", "delta omega"],
        "no words": [None, "", " "],
        None: ["a b c d"],
    }
    rows = [(text, lang) for lang, texts in corpus.items() for text in texts]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(2)
    expected = dict.fromkeys(["", "no words"], (None, None))
    for lang in corpus.keys() - {"no words", None}:
        doc_freq = Counter(
            word for text in corpus[lang] for word in set(split_words(text))
        )
        term_freq = Counter(word for text in corpus[lang] for word in split_words(text))
        common_words = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:3]
        counts = [term_freq[word] for word in common_words]
        expected[lang] = (common_words, [*counts, term_freq.total() - sum(counts)])
    actual = (
        QualityRules(common_words=3, min_reference_docs=1).references(docs).collect()
    )
    assert {row.language: (row.common, row.usage) for row in actual} == expected


def test_rare_words_are_pruned_before_shuffle(spark):
    rng = random.Random(0)
    unique_texts = [
        " ".join(rng.randbytes(50).hex() for _ in range(100)) for _ in range(200)
    ]
    docs = documents(spark, [f"the of and {words}" for words in unique_texts])
    existing_files = get_working_file_sizes(spark)
    (reference,) = QualityRules(common_words=3).references(docs).collect()
    bytes_written = sum(
        size
        for path, size in get_working_file_sizes(spark).items()
        if path not in existing_files
    )
    assert (reference.common, reference.usage) == (
        ["and", "of", "the"],
        [200, 200, 200, 20_000],
    )
    assert bytes_written < sum(map(len, unique_texts)) / 4


def test_jensen_shannon_distance_of_known_histograms(spark):
    rows = [
        ([1, 0], [0, 5]),
        ([2, 2], [7, 7]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1], None),
    ]
    df = spark.createDataFrame(rows, "p array<int>, q array<int>")
    distances = [
        row[0]
        for row in df.select(jensen_shannon_distance(col("p"), col("q"))).collect()
    ]
    assert distances == [1, 0, pytest.approx(0.557923), None, None]


def test_filters_divergent_texts_when_a_third_of_corpus_is_low_quality(spark):
    clean_texts = [generate_text(seed, 200) for seed in range(40)]
    uppercase_text = generate_text(50, 200).upper()
    german_text = generate_text(51, 400, lang="de")
    too_short_to_classify = generate_text(52, 24, lang="de")
    noisy_text = generate_text(53, 200).replace(" ", "$$$ ")
    docs = documents(
        spark,
        [
            *clean_texts,
            too_short_to_classify,
            uppercase_text,
            german_text,
            *[noisy_text] * 20,
        ],
    )
    rare_lang_docs = documents(spark, [german_text], lang=None).union(
        documents(spark, [german_text], lang="rare")
    )
    filtered_docs = QualityRules().keep(
        docs.union(rare_lang_docs).withColumn("kept", lit("own"))
    )
    assert sorted(
        row.text for row in filtered_docs.collect() if row.kept == "own"
    ) == sorted([*clean_texts, too_short_to_classify, german_text, german_text])


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts = (
        plans.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert (
        np.mean([row.kept for row in verdicts if row.quality and not row.base_failed])
        > 0.99
    )
    assert np.mean([row.kept for row in verdicts if not row.quality]) < 0.15
