"""Tests for the lexicon, Python function and language model scorers."""

import sys
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from tests.odd_tables import LEXICON, LISTINGS
from tests.support import collect_rows
from tests.tiny_model import write_model
from wiredesk import schemas
from wiredesk.learning.language_model import (
    create_onnx_scorer,
    create_transformer_scorer,
)
from wiredesk.operators.python_scorer import PythonScorer, build_word_list_model
from wiredesk.operators.sentiment import LexiconScorer
from wiredesk.operators.tickers import Listings
from wiredesk.plans.models import LANGUAGE_MODEL_SETTING, model_headline_labels
from wiredesk.session import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, overridden


def labelled(spark, scorer, headlines, *columns):
    events_df = spark.createDataFrame(
        enumerate(headlines), "n int, headline string"
    ).coalesce(1)
    return [row[1:] for row in collect_rows(scorer.label(events_df), "n", *columns)]


@pytest.mark.parametrize(
    "limits", [{}, {MAX_BROADCAST_ROWS.key: "2"}, {MAX_BROADCAST_BYTES.key: "10"}]
)
def test_lexicon_scorer_matches_whole_words_without_truncating_text(spark, limits):
    cases = {
        "GAINS, gains; sinks": (3, -1, "negative"),
        "regains gainsay can't 𠮷gains": (0, 0, "neutral"),
        "flat Débâcle": (2, -2, "negative"),
        "filler " * 20_000 + "soars": (1, 3, "positive"),
        None: (0, 0, "neutral"),
    }
    with overridden(spark, limits):
        scorer = LexiconScorer(spark.createDataFrame(LEXICON, schemas.LEXICON))
        actual = labelled(spark, scorer, cases, "matched_words", "score", "sentiment")
        listings = Listings(spark.createDataFrame(LISTINGS, schemas.LISTING))
        mentions_df = listings.mentions(
            spark.createDataFrame([("𠮷ACME BOLT",)], "headline string")
        )
    assert collect_rows(mentions_df, "symbol") == [("BOLT",)]
    assert actual == list(cases.values())


def test_python_and_native_lexicon_scorers_tokenise_identically(spark):
    headlines = ["gains²", "½sinks", "x_soars", "soars٣", "DÉBÂCLE📰", ""]
    native_scorer = LexiconScorer(spark.createDataFrame(LEXICON, schemas.LEXICON))
    python_scorer = PythonScorer.of(build_word_list_model(dict(LEXICON)))
    expected = labelled(spark, native_scorer, headlines, "sentiment")
    assert labelled(spark, python_scorer, headlines, "sentiment") == expected


def test_scoring_failures_are_isolated_per_row(spark):
    def model(texts):
        return [
            {"up": "positive", "down": "negative", "odd": "mixed"}[text]
            for text in texts
        ]

    headlines = ["up", "raises", "down", None, "odd", "up"]
    actual = labelled(
        spark, PythonScorer(lambda: model), headlines, "sentiment", "failed"
    )
    positive = ("positive", False)
    negative = ("negative", False)
    failed = ("neutral", True)
    assert actual == [positive, failed, negative, failed, failed, positive]


def test_model_load_error_fails_job(spark, tmp_path):
    with pytest.raises(PythonException, match="config.json"):
        labelled(
            spark,
            create_onnx_scorer(f"{tmp_path}/absent.onnx"),
            ["ACME gains"],
            "sentiment",
        )


def test_onnx_scorer_does_not_truncate_long_texts(spark, tmp_path):
    cases = {
        "ACME gains": ("positive", False),
        "sinks": ("negative", False),
        "a quiet day": ("neutral", False),
        "gains " + "filler " * 30 + "sinks " * 9: ("negative", False),
        None: ("neutral", True),
    }
    scorer = create_onnx_scorer(write_model(tmp_path), max_tokens=8, batch_size=3)
    assert labelled(spark, scorer, cases, "sentiment", "failed") == list(cases.values())


def test_plan_uses_language_model_from_session_config(spark, odd_dir, tmp_path):
    path = write_model(tmp_path)
    with overridden(spark, {LANGUAGE_MODEL_SETTING: path}):
        result_df = model_headline_labels(spark, odd_dir).where(
            "headline = 'ACME gains'"
        )
    assert set(collect_rows(result_df, "sentiment", "model")) == {("positive", path)}


def test_transformers_pipeline_receives_full_batches(monkeypatch):
    def fake_pipeline(task, model):
        return lambda texts, batch_size: [
            {"label": f"{model} {batch_size}"} for _ in texts
        ]

    monkeypatch.setitem(
        sys.modules, "transformers", SimpleNamespace(pipeline=fake_pipeline)
    )
    assert create_transformer_scorer("Named").load()(["a", "b"]) == ["named 2"] * 2
