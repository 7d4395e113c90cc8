"""Text scoring with a log-bilinear model trained on the corpus, plus a unigram baseline.

Tokens are words, with A-Z lower-cased, and one end token per text. Spark counts all of them.
Each task trains a model replica on its partition, and a shuffle averages the replicas.
Every word has its own embeddings. Frequent-word embeddings are broadcast to avoid hot keys, and
rare-word embeddings stay in a distributed table.
"""

import copy
import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    monotonically_increasing_id,
)

from wiredesk.llm.arrays import slice_by_text_bytes
from wiredesk.llm.columns import text_or_empty
from wiredesk.llm.log_bilinear import LogBilinear, Hyperparameters
from wiredesk.llm.rare_words import (
    RARE,
    USE_LISTS,
    RareWords,
    find_occurrences,
    build_occurrence_lists,
)
from wiredesk.session import eager_shuffle_cleanup
from wiredesk.sources.files import materialise

# The end token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""
_MAX_TOKEN_BYTES = 64
_AVERAGING_BLOCK_ROWS = 256
_SLICE_BYTES = 4 << 20
_COUNT_BATCH_BYTES = 16 << 20
_SLICES_PER_LOOKUP = 4


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``words`` with their ``counts``, plus total and distinct token counts.

    Frequent words have ids starting at 1. All others share id 0 and are handled by ``RareWords``.
    """

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def smoothed_total(self) -> int:
        """The sum of all add-one smoothed counts, including one for out-of-vocabulary words."""
        return self.tokens + self.distinct + 1

    def id_counts(self) -> np.ndarray:
        """Return the add-one smoothed count of each id."""
        smoothed_counts = self.counts + 1
        return np.append(self.smoothed_total - smoothed_counts.sum(), smoothed_counts)

    def look_up(self, tokens: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the id of each token."""
        return pc.index_in(tokens, self.words).fill_null(-1).to_numpy() + 1


@dataclass(frozen=True)
class LanguageModel:
    """A frequent-word vocabulary, its log-bilinear network, and the rare-word embeddings."""

    vocabulary: Vocabulary
    network: LogBilinear
    rare: RareWords

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        settings: Hyperparameters = Hyperparameters(),
        modelled_words: int | None = None,
        frequent_words: int = 200_000,
        epochs: int = 1,
    ) -> "LanguageModel":
        """Count and train on every token of every row, without deduplicating rows.

        Every word gets embeddings; those of the top ``frequent_words`` are broadcast. For a
        smaller model, set ``modelled_words`` to limit embeddings to that many of the frequent
        words. Null text is treated as empty. If there are no rows, every token is out of
        vocabulary. The embeddings depend slightly on the input partitioning, because each task
        trains independently; the counts do not.
        """
        texts = docs.select(text_or_empty(text_col).alias("text"))
        partial_counts = texts.mapInArrow(_count_tokens, "word string, n long")
        spark, rare_epochs = docs.sparkSession, epochs
        if modelled_words is not None:
            frequent_words = min(frequent_words, modelled_words)
            rare_epochs = 0
        with eager_shuffle_cleanup(spark):
            counts = materialise(
                partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
                "token-counts",
            )
            vocabulary = _build_vocabulary(counts, frequent_words)
            network = LogBilinear(vocabulary.id_counts(), settings)
            for epoch in range(epochs):
                _train_epoch(texts, vocabulary, network, epoch)
            find_rare = partial(
                _find_rare_word_uses, vocabulary=vocabulary, reach=settings.context
            )
            occurrences = texts.mapInArrow(find_rare, "window binary, word string")
            n_rare_tokens = vocabulary.tokens - int(vocabulary.counts.sum())
            n_rare_words = vocabulary.distinct - len(vocabulary.words)
            network_bc = spark.sparkContext.broadcast(network)
            rare = RareWords.fit(
                occurrences, n_rare_tokens, n_rare_words, network_bc, rare_epochs
            )
        return cls(vocabulary, network, rare)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known`` and two log10 probabilities of its text.

        ``base_score`` comes from the add-one unigram model and ``score`` from the network. Null
        text is scored as a single end token. Rows with null or duplicate ids are scored
        independently, other columns are ignored, and empty input returns no rows.
        """
        vocabulary = self.vocabulary
        network_bc = self.rare.network

        @arrow_udf(
            f"n_tokens long, n_known long, log_counts double, score double, {USE_LISTS}"
        )
        def score_frequent(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for encoded in _encode_texts(texts, vocabulary):
                    yield _score(*encoded, vocabulary, network_bc.value)

        scored = docs.select(id_col, score_frequent(text_or_empty(text_col))).toDF(
            "id", "scored"
        )
        row_id = monotonically_increasing_id().alias("row")
        scored = materialise(scored.select(row_id, "id", "scored.*"), "partial-scores")
        joined = scored.join(self.rare.score(scored), "row", "left")
        joined = joined.fillna(0, ["known", "logs", "in_context"])
        log_denominator = col("n_tokens") * math.log10(self.vocabulary.smoothed_total)
        return joined.select(
            col("id").alias(id_col),
            "n_tokens",
            (col("n_known") + col("known")).alias("n_known"),
            (col("log_counts") + col("logs") - log_denominator).alias("base_score"),
            (col("score") + col("logs") + col("in_context")).alias("score"),
        )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the token count of each text."""
    # With a space appended and leading whitespace trimmed, the split ends in exactly one end token.
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), _END_TOKEN, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return _hash_long_tokens(tokens.flatten()), tokens.value_lengths().to_numpy()


def _hash_long_tokens(tokens: pa.Array) -> pa.Array:
    """Replace long tokens with a space plus their SHA-256, so all are small enough to broadcast."""
    is_long = pc.greater(pc.binary_length(tokens), _MAX_TOKEN_BYTES)
    if not is_long.true_count:
        return tokens
    long_words = tokens.filter(is_long).to_pylist()
    digests = [f" {hashlib.sha256(word.encode()).hexdigest()}" for word in long_words]
    return pc.replace_with_mask(tokens, is_long, pa.array(digests))


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the tokens, token ids and per-text token counts for each slice of ``texts``."""
    # Arrow hashes the whole vocabulary for each lookup, so batch several slices per lookup.
    for slices in batched(slice_by_text_bytes(texts, _SLICE_BYTES), _SLICES_PER_LOOKUP):
        tokens, lengths = zip(*(_tokenise(texts[span]) for span in slices))
        ids = vocabulary.look_up(pa.chunked_array(tokens))
        yield from zip(
            tokens, np.split(ids, np.cumsum([len(chunk) for chunk in tokens])), lengths
        )


def _sort_by_word_length(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort by word length; shuffle data compresses far better when adjacent rows match in size."""
    return batch.take(pc.sort_indices(pc.binary_length(batch["word"])))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in slice_by_text_bytes(batch["text"], _COUNT_BATCH_BYTES):
            words, counts = pc.value_counts(_tokenise(batch["text"][span])[0]).flatten()
            yield _sort_by_word_length(pa.record_batch({"word": words, "n": counts}))


def _build_vocabulary(counts: DataFrame, max_words: int) -> Vocabulary:
    n_tokens, n_distinct = counts.agg(F.sum("n"), count("*")).first()
    # Filter on the minimum qualifying count first, so tasks don't each build a large top-k list.
    histogram = (
        counts.groupBy("n").count().orderBy(desc("n")).limit(max_words).toArrow()
    )
    thresholds = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) >= max_words
    ]
    candidates = counts.where(col("n") >= int(thresholds.max(initial=0)))
    top_words = candidates.orderBy(desc("n"), "word").limit(max_words).toArrow()
    words = top_words["word"].combine_chunks().cast(pa.string())
    return Vocabulary(words, top_words["n"].to_numpy(), n_tokens or 0, n_distinct)


def _train_epoch(
    texts: DataFrame, vocabulary: Vocabulary, network: LogBilinear, epoch: int
) -> None:
    """Update each parameter row by the token-weighted mean delta of the tasks that changed it."""
    # Tasks can rebuild the untrained network from the counts and seed, which avoids serialising it.
    build_untrained = partial(LogBilinear, vocabulary.id_counts(), network.settings)
    build_replica = partial(copy.deepcopy, network) if epoch else build_untrained
    train = partial(
        _train_replica, vocabulary=vocabulary, start=build_replica, epoch=epoch
    )
    average = partial(_average_updates, dimensions=network.settings.dimensions)
    deltas = texts.mapInArrow(train, "row long, seen long, change binary")
    mean_deltas = deltas.repartition("row").mapInArrow(average, "row long, mean binary")
    for row, mean_delta in mean_deltas.collect():
        block = network.table[row : row + _AVERAGING_BLOCK_ROWS]
        block += np.frombuffer(mean_delta, np.float32).reshape(block.shape)


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    start: Callable[[], LogBilinear],
    epoch: int,
) -> Iterator[pa.RecordBatch]:
    network, n_tokens = start(), 0
    initial_table = network.table.copy()
    rng = np.random.default_rng(
        [network.settings.seed, epoch, TaskContext.get().partitionId()]
    )
    for batch in batches:
        for _, ids, lengths in _encode_texts(batch["text"], vocabulary):
            network.train(ids, network.histories(ids, lengths), rng)
            n_tokens += len(ids)
    if n_tokens:
        delta = (network.table - initial_table).astype(np.float16)
        rows = np.arange(0, len(delta), _AVERAGING_BLOCK_ROWS)
        blocks = [delta[row : row + _AVERAGING_BLOCK_ROWS].tobytes() for row in rows]
        yield pa.record_batch(
            {"row": rows, "seen": np.full(len(rows), n_tokens), "change": blocks}
        )


def _average_updates(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    weights = defaultdict(float)
    for batch in batches:
        for row, n_tokens, block in zip(*batch.to_pydict().values()):
            delta = (
                np.frombuffer(block, np.float16).reshape(-1, dimensions).astype(float)
            )
            sums[row] += n_tokens * delta
            weights[row] += n_tokens * delta.any(axis=1, keepdims=True)
    if sums:
        means = [
            (sums[row] / np.maximum(weights[row], 1)).astype(np.float32) for row in sums
        ]
        yield pa.record_batch(
            {"row": list(sums), "mean": [mean.tobytes() for mean in means]}
        )


def _find_rare_word_uses(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, reach: int
) -> Iterator[pa.RecordBatch]:
    padding_id = len(vocabulary.id_counts())
    for batch in batches:
        for encoded in _encode_texts(batch["text"], vocabulary):
            yield _sort_by_word_length(find_occurrences(*encoded, reach, padding_id))


def _score(
    tokens: pa.Array,
    ids: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
    network: LogBilinear,
) -> pa.StructArray:
    """Score the n-grams that contain only frequent words, and list the rare-word occurrences."""
    histories = network.histories(ids, lengths)
    log_counts = np.log10(np.append(0, vocabulary.counts) + 1)[ids]
    log10_probs = (ids == RARE) * -math.log10(vocabulary.id_counts()[RARE])
    frequent_idx = np.flatnonzero(
        (ids != RARE) & np.all([lagged != RARE for lagged in histories.T], axis=0)
    )
    ln_probs = network.log_probabilities(
        ids.take(frequent_idx), histories.take(frequent_idx, axis=0)
    )
    log10_probs[frequent_idx] = ln_probs / math.log(10)
    sum_per_text = partial(np.add.reduceat, indices=np.cumsum(lengths) - lengths)
    fields = {
        "n_tokens": lengths.astype(np.int64),
        "n_known": sum_per_text(ids != RARE, dtype=np.int64),
        "log_counts": sum_per_text(log_counts),
        "score": sum_per_text(log10_probs),
    }
    occurrences = build_occurrence_lists(
        tokens, ids, lengths, network.settings.context, network.padding
    )
    return pa.record_batch(fields | occurrences).to_struct_array()
