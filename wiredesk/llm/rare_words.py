"""Embeddings for words outside a language model's network vocabulary, stored in a Spark table.

The network maps all these words to the single id ``RARE``. Each word has a ``context`` vector,
added to that id's embedding, and its own ``target`` vector. The id's probability is split across
hash-assigned classes by add-one counts, and within a class by an exact softmax over target vectors.

Each occurrence is shuffled to its word's vectors along with the ``window`` of surrounding ids, so
no process holds the whole table and the vocabulary can be arbitrarily large.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    inline,
    isnull,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from wiredesk.llm.log_bilinear import (
    LogBilinear,
    apply_adagrad_step,
    log_softmax,
    iter_key_runs,
)
from wiredesk.operators.skew import lookup_join, sample_slice_boundaries
from wiredesk.session import parallelism
from wiredesk.sources.files import BucketedRows, materialise_in_buckets

RARE = 0
USE_LISTS = (
    "alone array<struct<window binary, word string>>, "
    "preceded array<struct<entry int, window binary, word string, pos int, earlier string>>"
)
_CLASS_WORDS = 256
_USES_AT_ONCE = 200_000


@dataclass(frozen=True)
class RareWords:
    """An embedding ``table`` with each ``word``, its count ``n`` and its two vectors."""

    stored: BucketedRows
    classes: int
    network: Broadcast

    @property
    def table(self) -> DataFrame:
        """The embedding table, with one row per word."""
        return self.stored.rows

    @classmethod
    def fit(
        cls,
        occurrences: DataFrame,
        num_tokens: int,
        vocab_size: int,
        network: Broadcast,
        epochs: int,
    ) -> "RareWords":
        """Train on ``num_tokens`` occurrences of ``vocab_size`` words, with the network frozen.

        Occurrences are partitioned by word. Neighbouring rare words use the shared ``RARE`` vector.
        """
        num_partitions = max(1, math.ceil(num_tokens / _USES_AT_ONCE))
        partitioned = occurrences.repartition(num_partitions, "word")
        train = partial(_train_word_vectors, shared=network, epochs=epochs)
        table = partitioned.mapInArrow(
            train, "word string, n long, context binary, target binary"
        )
        num_classes = max(1, math.ceil(vocab_size / _CLASS_WORDS))
        return cls(
            materialise_in_buckets(table, "word-vectors", "word", num_partitions),
            num_classes,
            network,
        )

    def score(self, texts: DataFrame) -> DataFrame:
        """Return the count of ``known`` occurrences and two log10 sums for each ``row``.

        ``texts`` must have the columns from ``build_occurrence_lists``. ``logs`` sums the log
        add-one counts of known occurrences. ``in_context`` sums the network's log probabilities for
        predictions with a rare word as context or target, plus the within-class context adjustment.
        """
        isolated = texts.select("row", posexplode("alone")).select(
            "row", "pos", "col.*"
        )
        preceded = texts.select("row", inline("preceded"))
        occurrences = texts.select(
            explode(concat("alone.word", "preceded.word")).alias("word")
        )
        word_class = pmod(xxhash64("word"), lit(self.classes))
        hot_classes = sorted(
            {
                value
                for value, _ in sample_slice_boundaries(
                    occurrences, word_class, struct(word_class)
                )
            }
        )
        # Salt hot classes to spread their occurrences, and replicate their words to every salt.
        num_salts = when(
            word_class.isin(hot_classes), parallelism(texts.sparkSession)
        ).otherwise(1)
        salt = pmod(F.hash("row", "pos"), num_salts)
        isolated, preceded = (
            df.withColumn("salt", salt).drop("pos") for df in (isolated, preceded)
        )
        occurrences = self._with_contexts(preceded).unionByName(
            isolated, allowMissingColumns=True
        )
        words = self.table.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
        score = partial(_score_classes, shared=self.network)
        return (
            words.unionByName(occurrences, allowMissingColumns=True)
            # Keep the mostly empty columns adjacent so that they compress as a single run.
            .select("n", "context", "target", "salt", "entry", "window", "word", "row")
            .repartition(word_class, "salt")
            .drop("salt")
            .withColumn("class", word_class)
            .sortWithinPartitions(
                2 * col("class") + isnull("n").cast("long"), "row", "entry"
            )
            .drop("entry")
            .mapInArrow(score, "row long, known long, logs double, in_context double")
            .groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in ("known", "logs", "in_context")))
        )

    def _with_contexts(self, preceded: DataFrame) -> DataFrame:
        """Replace each ``earlier`` word with its ``context`` vector."""
        zero_vector = np.zeros(
            self.network.value.settings.dimensions, np.float16
        ).tobytes()
        # Avoid shuffling the vectors if there are enough buckets for the core and row counts.
        num_buckets = self.stored.buckets
        num_cores = preceded.sparkSession.sparkContext.defaultParallelism
        has_enough_buckets = (
            num_buckets >= num_cores and num_buckets * _USES_AT_ONCE >= preceded.count()
        )
        table = self.stored.in_place if has_enough_buckets else self.table
        contexts = table.select(col("word").alias("earlier"), "context")
        joined = lookup_join(preceded, contexts, "earlier", "left")
        return joined.withColumn("context", nvl("context", lit(zero_vector))).drop(
            "earlier"
        )


def find_occurrences(
    tokens: pa.Array, ids: np.ndarray, lengths: np.ndarray, reach: int, padding: int
) -> pa.RecordBatch:
    """Return each rare ``word`` in the concatenated texts with its context ``window``."""
    positions = np.flatnonzero(ids == RARE)
    ends = np.cumsum(lengths)
    text_idx = np.searchsorted(ends, positions, side="right")
    window_idx = positions[:, None] + np.delete(np.arange(-reach, reach + 1), reach)
    in_bounds = (window_idx >= (ends - lengths)[text_idx, None]) & (
        window_idx < ends[text_idx, None]
    )
    windows = np.where(in_bounds, ids.take(window_idx, mode="clip"), padding).astype(
        np.int32
    )
    return pa.record_batch(
        {"window": _pack_rows(windows), "word": tokens.take(positions)}
    )


def build_occurrence_lists(
    tokens: pa.Array, ids: np.ndarray, lengths: np.ndarray, reach: int, padding: int
) -> dict[str, pa.Array]:
    """Return each text's rare word occurrences in the ``USE_LISTS`` schema.

    An occurrence appears in ``preceded`` once per ``earlier`` rare word within ``reach`` tokens, or
    in ``alone`` if there is none. If it has several entries, ``entry`` gives their order and only
    the last holds the window.
    """
    positions = np.flatnonzero(ids == RARE)
    bounds = np.append(0, np.cumsum(lengths))
    occurrences = find_occurrences(tokens, ids, lengths, reach, padding)
    preceded_idx, window_offsets = np.nonzero(
        _unpack_windows(occurrences, reach)[:, :reach] == RARE
    )
    neighbour_counts = np.bincount(preceded_idx, minlength=len(positions))
    isolated_idx = np.flatnonzero(neighbour_counts == 0)
    preceded_positions = positions[preceded_idx]
    has_next_entry = np.diff(preceded_idx, append=-1) == 0
    fields = {
        "entry": pa.array(
            np.arange(len(preceded_idx), dtype=np.int32),
            mask=neighbour_counts[preceded_idx] == 1,
        ),
        "window": occurrences["window"].take(
            pa.array(preceded_idx, mask=has_next_entry)
        ),
        "word": occurrences["word"].take(preceded_idx),
        "pos": preceded_positions.astype(np.int32),
        "earlier": tokens.take(preceded_positions - reach + window_offsets),
    }

    def group_by_text(rows: pa.RecordBatch, token_positions: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(token_positions, bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, rows.to_struct_array())

    return {
        "alone": group_by_text(occurrences.take(isolated_idx), positions[isolated_idx]),
        "preceded": group_by_text(pa.record_batch(fields), preceded_positions),
    }


def _pack_rows(rows: np.ndarray) -> pa.Array:
    binary_type = pa.binary(rows.shape[1] * rows.itemsize)
    data = pa.py_buffer(rows.tobytes())
    return pa.Array.from_buffers(binary_type, len(rows), [None, data]).cast(pa.binary())


def _unpack_rows(rows: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Invert ``_pack_rows``. A value may hold several rows, and nulls are skipped."""
    rows = rows.drop_null().cast(pa.binary())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(rows)], rows), b"")
    return np.frombuffer(joined[0].as_py(), dtype).reshape(-1, width)


def _unpack_windows(occurrences: pa.RecordBatch, reach: int) -> np.ndarray:
    return np.insert(
        _unpack_rows(occurrences["window"], np.int32, 2 * reach), reach, RARE, axis=1
    )


def _history(windows: np.ndarray, step: int) -> np.ndarray:
    """Return the left context at offset ``step`` from each window's centre, nearest first."""
    return windows[:, step : step + windows.shape[1] // 2][:, ::-1]


def _train_word_vectors(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, epochs: int
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    network = shared.value
    settings = shared.value.settings
    if not batches:
        return
    # Sort so that the result does not depend on shuffle order.
    occurrences = pa.concat_batches(batches).sort_by(
        [("word", "ascending"), ("window", "ascending")]
    )
    words = occurrences["word"].dictionary_encode()
    windows = _unpack_windows(occurrences, settings.context)
    codes = words.indices.to_numpy()
    vectors = np.zeros((2, len(words.dictionary), settings.dimensions), np.float32)
    contexts, targets = vectors
    squared_grads = np.ones(vectors.shape[:2], np.float32)
    predicted = network.predict(_history(windows, 0))
    rng = np.random.default_rng([settings.seed, TaskContext.get().partitionId()])
    num_steps = math.ceil(len(codes) / settings.batch_tokens)
    for _ in range(epochs):
        for batch_idx in np.array_split(rng.permutation(len(codes)), num_steps):
            rows = codes[batch_idx]
            batch_windows = windows.take(batch_idx, axis=0)
            grads = _context_gradients(
                contexts.take(rows, axis=0), batch_windows, network, rng
            )
            apply_adagrad_step(
                contexts, squared_grads[0], rows, grads, settings.learning_rate
            )
            noise_idx = rng.integers(
                len(codes), size=(len(rows), settings.noise_samples)
            )
            candidates = predicted.take(np.column_stack([batch_idx, noise_idx]), axis=0)
            grads = _target_gradients(targets.take(rows, axis=0), candidates)
            apply_adagrad_step(
                targets, squared_grads[1], rows, grads, settings.learning_rate
            )
    columns = [
        words.dictionary,
        np.bincount(codes),
        *map(_pack_rows, vectors.astype(np.float16)),
    ]
    yield pa.record_batch(columns, ["word", "n", "context", "target"])


def _context_gradients(
    vectors: np.ndarray,
    windows: np.ndarray,
    network: LogBilinear,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute each occurrence's context vector gradient for predicting the following tokens."""
    reach = network.settings.context
    grads = np.zeros_like(vectors)
    for step in range(1, reach + 1):
        valid_idx = np.flatnonzero(windows[:, reach + step] != network.padding)
        shifts = np.zeros((len(valid_idx), reach, vectors.shape[1]), np.float32)
        shifts[:, step - 1] = vectors[valid_idx]
        tokens = windows[valid_idx, reach + step]
        histories = _history(windows, step)[valid_idx]
        grads[valid_idx] += network.context_gradients(tokens, histories, shifts, rng)[
            :, step - 1
        ]
    return grads


def _target_gradients(vectors: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Compute noise-contrastive gradients, with each row's first prediction as the positive."""
    logits = np.einsum("bkd,bd->bk", predicted, vectors) - math.log(
        predicted.shape[1] - 1
    )
    error = -0.5 - 0.5 * np.tanh(logits / 2)
    error[:, 0] += 1
    return np.einsum("bk,bkd->bd", error, predicted)


def _score_classes(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Score a stream in which each class's word rows precede its occurrence rows."""
    carryover = []
    for batch in _coalesce_batches(batches):
        words = pa.concat_batches([*carryover, batch.filter(batch["n"].is_valid())])
        yield _score_occurrences(
            batch.filter(batch["n"].is_null()), words, shared.value
        )
        carryover = [words.filter(pc.equal(words["class"], batch["class"][-1]))]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge into larger batches that each end on a word row or an occurrence's last entry."""
    buffered, num_rows = [], 0
    for batch in batches:
        is_boundary = pc.or_(batch["n"].is_valid(), batch["window"].is_valid())
        if num_rows + len(batch) >= _USES_AT_ONCE and is_boundary.true_count:
            end = pc.indices_nonzero(is_boundary)[-1].as_py() + 1
            merged = pa.concat_batches([*buffered, batch[:end]])
            buffered, num_rows, batch = [], 0, batch[end:]
            yield merged
        buffered.append(batch)
        num_rows += len(batch)
    if num_rows:
        yield pa.concat_batches(buffered)


def _score_occurrences(
    entries: pa.RecordBatch, words: pa.RecordBatch, network: LogBilinear
) -> pa.RecordBatch:
    reach = network.settings.context
    dimensions = network.settings.dimensions

    def unpack_vectors(column: pa.Array) -> np.ndarray:
        return _unpack_rows(column, np.float16, dimensions).astype(np.float32)

    occurrences = entries.select(["row", "word", "window"]).filter(
        entries["window"].is_valid()
    )
    word_idx = pc.index_in(occurrences["word"], words["word"]).fill_null(-1).to_numpy()
    known_idx = np.flatnonzero(word_idx >= 0)
    windows = _unpack_windows(occurrences, reach)
    shifts = np.zeros((*windows.shape, dimensions), np.float32)
    shifts[known_idx, reach] = unpack_vectors(words["context"])[word_idx[known_idx]]
    shifts[:, :reach][windows[:, :reach] == RARE] = unpack_vectors(entries["context"])

    # Attribute each prediction to the last rare word involved, so it is scored only once.
    log_scores = np.zeros(len(occurrences))
    active_idx = np.arange(len(occurrences))
    for step in range(reach + 1):
        tokens = windows[:, reach + step]
        if step:
            active_idx = active_idx[
                (tokens[active_idx] != RARE) & (tokens[active_idx] != network.padding)
            ]
        context = (
            _history(windows, step)[active_idx],
            _history(shifts, step)[active_idx],
        )
        log_scores[active_idx] += network.log_probabilities(
            tokens[active_idx], *context
        )

    predicted = network.predict(_history(windows, 0), _history(shifts, 0))
    counts = words["n"].to_numpy() + 1
    classes = words["class"].to_numpy()
    targets = unpack_vectors(words["target"])
    class_slices = dict(iter_key_runs(classes))
    targets[:, -1] += np.log(counts)
    for word_class, run in iter_key_runs(classes[word_idx[known_idx]]):
        idx = known_idx[run]
        class_slice = class_slices[word_class]
        log_scores[idx] += log_softmax(
            targets[class_slice], predicted[idx], word_idx[idx] - class_slice.start
        )
        log_scores[idx] -= np.log(counts[word_idx[idx]] / counts[class_slice].sum())
    fields = {
        "row": occurrences["row"],
        "known": (word_idx >= 0).astype(np.int64),
        "logs": np.log10(np.append(counts, 1))[word_idx],
        "in_context": log_scores / math.log(10),
    }
    return pa.record_batch(fields)
