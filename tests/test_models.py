"""Tests for the trained models, including accuracy on held-out data."""

import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, sort_array

from tests.support import assert_same_rows, connect_duckdb, collect_rows
from wiredesk import schemas
from wiredesk.learning import sentiment_model
from wiredesk.learning.forecast import forecast_volume
from wiredesk.learning.topics import find_topics
from wiredesk.plans import models
from wiredesk.plans.common_sql import BRONZE, RECORDS, scored
from wiredesk.sources.inputs import read_table


@pytest.mark.parametrize(("scale", "floor"), [("sf0.01", 0.82), ("sf0.1", 0.90)])
def test_sentiment_model_is_accurate_on_held_out_rows(spark, data_root, scale, floor):
    data_dir = str(data_root / scale)
    predictions = models.sentiment_model_training(spark, data_dir).collect()
    holdout_df = read_table(spark, data_dir, "labeled_headlines").where("holdout")
    assert_same_rows(
        [row[:2] for row in predictions],
        collect_rows(holdout_df, "label_id", "sentiment"),
    )
    eval_rows = [
        row
        for row in predictions
        if row.actual in schemas.SENTIMENTS and row.confidence
    ]
    assert all(1 / 3 <= row.confidence <= 1 for row in eval_rows)
    assert np.mean([row.actual == row.predicted for row in eval_rows]) >= floor


def test_sentiment_model_ignores_held_out_labels_case_and_invalid_rows(spark, tmp_path):
    examples = [
        *[("sales are brisk", "positive", False)] * 3,
        *[("sales are not brisk", "negative", False)] * 3,
        *[
            ("sales are brisk", label, False)
            for label in ["unsure", "Negative", None] * 5
        ],
        *[("sales are brisk", "negative", True)] * 20,
        ("SALES ARE NOT BRISK", "negative", True),
        ("", "positive", True),
        (None, "positive", True),
    ]
    rows = [(label_id, *example) for label_id, example in enumerate(examples)]
    labelled_df = spark.createDataFrame(rows, schemas.LABELED_HEADLINE)
    sentiment_model.train(labelled_df, str(tmp_path / "model"))
    scorer = sentiment_model.LearnedScorer(str(tmp_path / "model"))
    scored_df = sentiment_model.score_holdout(labelled_df, scorer)
    predictions = scored_df.orderBy("label_id").collect()
    assert [row.predicted for row in predictions] == ["positive"] * 20 + [
        "negative"
    ] + ["neutral"] * 2
    assert [row.confidence for row in predictions[-2:]] == [None, None]
    assert_same_rows(sentiment_model.accuracy(scored_df).collect(), [(21, 1 / 21)])


def test_streaming_model_labels_all_records_and_mostly_agrees_with_lexicon(
    spark, sample_dir
):
    actual = collect_rows(models.stream_learned_sentiment(spark, sample_dir))
    with connect_duckdb(sample_dir) as connection:
        expected = connection.sql(
            f"""WITH {RECORDS} SELECT partition_id, record_offset, source, headline, sentiment
            FROM ({scored("records")}) ORDER BY 1, 2"""
        ).fetchall()
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert all(row[4] == "neutral" for row in actual if not row[3])
    for label in schemas.SENTIMENTS:
        matches = [
            model_row[4] == label
            for model_row, lexicon_row in zip(actual, expected)
            if lexicon_row[4] == label
        ]
        assert np.mean(matches) >= 0.8


def test_fallback_model_labels_all_bronze_rows_and_reports_model_name(spark, any_dir):
    predictions = models.model_headline_labels(spark, any_dir).collect()
    bronze_df = read_table(spark, any_dir, "bronze_news")
    assert_same_rows(
        [row[:2] for row in predictions],
        collect_rows(bronze_df, "arrival_seq", "headline"),
    )
    assert all(
        row.sentiment in schemas.SENTIMENTS and row.model == "naive-bayes"
        for row in predictions
    )
    assert all(row.sentiment == "neutral" for row in predictions if not row.headline)


def unit_vectors(headlines):
    word_sets = [
        set(re.findall(r"[^\W_]+", headline.lower())) for headline in headlines
    ]
    doc_freq = Counter(word for words in word_sets for word in words)
    vocabulary = [
        word for word, n in doc_freq.items() if 5 <= n <= 0.05 * len(headlines)
    ]
    term_matrix = np.array(
        [[word in words for word in vocabulary] for words in word_sets], np.float32
    )
    return term_matrix / np.maximum(
        np.linalg.norm(term_matrix, axis=-1, keepdims=True), 1
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_topic_clusters_converge_and_reduce_variance(spark, data_root, scale):
    assignments = models.headline_topics(spark, str(data_root / scale)).collect()
    vectors = unit_vectors([row.headline for row in assignments])
    assert [row.topic is not None for row in assignments] == list(vectors.any(axis=1))
    vectors = vectors[vectors.any(axis=1)].astype(float)
    topics = np.array([row.topic for row in assignments if row.topic is not None])
    assert set(topics) == set(range(8))
    centroids = np.array([vectors[topics == topic].mean(axis=0) for topic in range(8)])
    sq_distances = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    assigned_sq_distances = sq_distances[np.arange(len(topics)), topics]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.98 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_topics_cover_each_distinct_headline(spark, any_dir):
    silver_df = read_table(spark, any_dir, "silver_history")
    result_df = models.headline_topics(spark, any_dir)
    assert collect_rows(result_df, "headline", "row_count") == collect_rows(
        silver_df.groupBy("headline").count()
    )


def test_topics_separate_synthetic_themes(spark):
    themes = ["oil barrel", "chip wafer"]
    headlines = [(f"{themes[n % 2]} n{n}",) for n in range(20)] + [("alone",), ("",)]
    topics = find_topics(
        spark.createDataFrame(headlines, "headline string"), 2, max_one_in=2
    )
    top_words_df = (
        topics.leading_words().groupBy("topic").agg(sort_array(collect_list("word")))
    )
    assert sorted(row[1] for row in top_words_df.collect()) == [
        ["barrel", "oil"],
        ["chip", "wafer"],
    ]
    assert collect_rows(topics.headlines().where("topic IS NULL"), "headline") == [
        ("",),
        ("alone",),
    ]


@pytest.mark.parametrize(("scale", "ceiling"), [("sf0.01", 0.9), ("sf0.1", 0.4)])
def test_forecast_outperforms_mean_baseline(spark, data_root, scale, ceiling):
    data_dir = str(data_root / scale)
    with connect_duckdb(data_dir) as connection:
        hourly = connection.sql(
            f"""WITH {BRONZE} SELECT source, date_trunc('hour', ingested_at), count(*)
            FROM bronze WHERE source IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    counts = {(source, hour): n for source, hour, n in hourly}
    baseline = Counter()
    for source, hour, n in hourly:
        if hour < datetime(2025, 3, 14):
            baseline[source] += n / (11 * 24)
    forecasts = models.source_volume_forecast(spark, data_dir).collect()
    assert Counter(row.source for row in forecasts) == dict.fromkeys(baseline, 72)
    assert all(
        row.actual == counts.get(row[:2], 0) and row.forecast >= 0 for row in forecasts
    )
    squared_error = sum((row.actual - row.forecast) ** 2 for row in forecasts)
    assert squared_error <= ceiling * sum(
        (row.actual - baseline[row.source]) ** 2 for row in forecasts
    )


def test_forecast_reproduces_exact_seasonality_without_data_leakage(spark):
    monday = datetime(2025, 3, 3, 9)
    days = [monday + timedelta(days=n) for n in range(11)]
    train_rows = [
        ("Wire", day) for day in days for _ in range(2 if day.weekday() > 4 else 6)
    ]
    holdout_rows = [("Wire", datetime(2025, 3, 14, 3))] * 50 + [
        ("New", datetime(2025, 3, 14, 3))
    ]
    bronze_df = spark.createDataFrame(
        [*train_rows, *holdout_rows, (None, monday)],
        "source string, ingested_at timestamp",
    )
    forecast_df = forecast_volume(bronze_df, datetime(2025, 3, 14, tzinfo=UTC))
    assert forecast_df.count() == 72
    assert_same_rows(
        forecast_df.where("actual > 0 OR forecast > 0").collect(),
        [
            ("Wire", datetime(2025, 3, 14, 3), 50, 0.0),
            ("Wire", datetime(2025, 3, 14, 9), 0, 6.0),
            ("Wire", datetime(2025, 3, 15, 9), 0, 2.0),
            ("Wire", datetime(2025, 3, 16, 9), 0, 2.0),
        ],
    )


def test_forecast_is_finite_with_short_history(spark, any_dir):
    forecasts = models.source_volume_forecast(spark, any_dir).collect()
    assert all(0 <= row.forecast < np.inf for row in forecasts)
