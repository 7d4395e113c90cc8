"""Headline sentiment labelling with a user-supplied Python model."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, pandas_udf

from wiredesk.functions.text import is_word_character
from wiredesk.schemas import NEGATIVE, NEUTRAL, POSITIVE, SENTIMENTS
from wiredesk.sources.files import materialise

Model = Callable[[list[str | None]], Sequence[str]]


class PythonScorer:
    """Runs batch inference on headlines and isolates the ones the model fails on.

    ``load`` returns a function that maps a list of texts to labels. It runs on the executors,
    once per Python worker, so the weights are never serialised with the tasks. A load error
    fails the job, as the output would otherwise look like a feed of neutral news.
    """

    def __init__(self, load: Callable[[], Model], batch_size: int = 64):
        self.load = load
        self._batch_size = batch_size
        self._loaded = None

    @classmethod
    def of(cls, score: Callable[[str | None], str]) -> "PythonScorer":
        """Create a scorer from a function that labels a single text."""
        return cls(lambda: lambda texts: [score(text) for text in texts], batch_size=1)

    def label(self, events: DataFrame) -> DataFrame:
        """Add ``sentiment``, and a ``failed`` flag for model errors and unknown labels."""
        if self._loaded is None:
            # Each worker caches its own copy of a broadcast value across tasks and micro-batches.
            self._loaded = events.sparkSession.sparkContext.broadcast([])
        load = self.load
        model_cache = self._loaded
        batch_size = self._batch_size

        @pandas_udf("string")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            if not model_cache.value:
                model_cache.value.append(load())
            for headlines in batches:
                # Deduplicate to score each text once, and sort by length to minimise batch padding.
                texts = sorted(
                    dict.fromkeys(headlines), key=lambda text: len(text or "")
                )
                labels = []
                for start in range(0, len(texts), batch_size):
                    labels += _predict_with_bisection(
                        model_cache.value[0], texts[start : start + batch_size]
                    )
                yield headlines.map(dict(zip(texts, labels)).get)

        predictions = events.withColumn("_label", predict("headline"))
        return predictions.select(
            *events.columns,
            coalesce("_label", lit(NEUTRAL)).alias("sentiment"),
            isnull("_label").alias("failed"),
        )


def _predict_with_bisection(model: Model, texts: list[str | None]) -> list[str | None]:
    """Label a batch, recursively bisecting it on error to isolate the failing texts."""
    try:
        predictions = zip(texts, model(texts), strict=True)
        return [label if label in SENTIMENTS else None for _, label in predictions]
    except Exception:
        if len(texts) == 1:
            return [None]
        mid = len(texts) // 2
        return _predict_with_bisection(model, texts[:mid]) + _predict_with_bisection(
            model, texts[mid:]
        )


def build_word_list_scorer(lexicon: DataFrame) -> PythonScorer:
    """Wrap ``build_word_list_model`` in a scorer that loads weights from a file on each worker."""
    (path,) = materialise(
        lexicon.select("term", "weight").repartition(1), "weights"
    ).inputFiles()
    lexicon.sparkSession.sparkContext.addFile(path)

    def load_model() -> Model:
        weights = pq.read_table(SparkFiles.get(path.rpartition("/")[2])).to_pydict()
        score = build_word_list_model(dict(zip(weights["term"], weights["weight"])))
        return lambda texts: [score(text) for text in texts]

    return PythonScorer(load_model, batch_size=1)


def build_word_list_model(
    weights: Mapping[str, int], max_words: int = 512
) -> Callable[[str], str]:
    """Build a lexicon model that, like a language model, rejects null and overlong headlines."""
    word_pattern = re.compile(r"[^\W_]+")

    def score(headline: str) -> str:
        text = headline.lower()
        if not text.isascii():
            text = "".join(char if is_word_character(char) else " " for char in text)
        words = word_pattern.findall(text)
        if len(words) > max_words:
            raise ValueError(f"{len(words)} words are more than {max_words}")
        total = sum(filter(None, map(weights.get, words)))
        return POSITIVE if total > 0 else NEGATIVE if total < 0 else NEUTRAL

    return score
