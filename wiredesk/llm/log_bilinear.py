"""A class-factored log-bilinear language model in NumPy.

The predicted vector is the sum of the previous tokens' embeddings, each multiplied by a matrix for
its position (Mnih and Teh, 2012). The next token is predicted hierarchically: its class, then its
subclass in a large vocabulary, then the token itself (Baltescu and Blunsom, 2015). All levels are
trained by noise-contrastive estimation (NCE), which needs no normaliser; scoring is exactly normalised.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_NOISE_DRAWS_PER_OUTCOME = 16
_MAX_WIDTH = 90
_SCORING_BATCH_SIZE = 1 << 20
# Sized so that a batch's vectors or logits stay in the CPU cache between operations.
_CONTRASTIVE_BATCH_SIZE = 512
_SUM_BATCH_SIZE = 2048
_LOGIT_COLUMNS = 1008
_MASKED_LOGIT = -1e4


@dataclass(frozen=True)
class Hyperparameters:
    """Model architecture and training settings."""

    context: int = 2
    dimensions: int = 16
    noise_samples: int = 2
    batch_tokens: int = 8192
    learning_rate: float = 0.5
    seed: int = 0


class LogBilinear:
    """A model over the token ids below ``len(counts)``. Texts are left-padded with id ``padding``.

    All parameters are rows of ``table``, which makes replicas easy to average: output embeddings
    (tokens, then classes), then context embeddings, then position matrices. The last component of
    a predicted vector is always 1, so the last component of an output embedding is its bias.
    """

    def __init__(self, counts: np.ndarray, settings: Hyperparameters) -> None:
        self.settings = settings
        self.padding = len(counts)
        # Outcomes come in groups of equal width, and each group is one outcome of the next level.
        depth = next(n for n in count(2) if _MAX_WIDTH**n >= len(counts))
        self._width = width = next(n for n in count(1) if n**depth >= len(counts))
        levels, totals = [], counts.astype(float)
        for _ in range(depth):
            levels.append(np.pad(totals, (0, -len(totals) % width)).reshape(-1, width))
            totals = levels[-1].sum(axis=1)
        level_offsets = np.cumsum([0, *(level.size for level in levels[:-1])])
        paths = level_offsets + np.arange(len(counts))[:, None] // width ** np.arange(
            depth
        )
        self._paths = paths.astype(np.int32)
        grouped_counts = np.vstack(levels)
        probs = grouped_counts / np.maximum(
            grouped_counts.sum(axis=1, keepdims=True), 1
        )
        self._noise, self._log_noise = _build_noise_tables(probs)
        self._inputs = probs.size
        self._mixers = self._inputs + self.padding + 1
        n_rows = self._mixers + settings.context * settings.dimensions
        rng = np.random.default_rng(settings.seed)
        self.table = rng.normal(0, 0.1, (n_rows, settings.dimensions)).astype(
            np.float32
        )
        self.table[self._mixers :] += np.tile(
            np.eye(settings.dimensions), (settings.context, 1)
        )
        # Initialise the outputs so that the untrained model gives the unigram distribution.
        self.table[: self._inputs] = 0
        bias = np.log(probs, out=np.full_like(probs, _MASKED_LOGIT), where=probs > 0)
        self.table[: self._inputs, -1] = bias.ravel()
        self._squares = np.ones(n_rows, np.float32)

    def histories(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the ids preceding each token of the concatenated texts, most recent first."""
        positions = np.arange(len(tokens)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        lags = range(1, self.settings.context + 1)
        lagged = [
            np.where(positions >= lag, np.roll(tokens, lag), self.padding)
            for lag in lags
        ]
        return np.stack(lagged, axis=1)

    def train(
        self, tokens: np.ndarray, histories: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one pass over the tokens, in shuffled mini-batches."""
        n_batches = math.ceil(len(tokens) / self.settings.batch_tokens)
        for batch_idx in np.array_split(rng.permutation(len(tokens)), n_batches):
            self._step(tokens.take(batch_idx), histories.take(batch_idx, axis=0), rng)

    def predict(
        self, histories: np.ndarray, shifts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the predicted vectors, first adding any ``shifts`` to the context embeddings."""
        return self._mix(self._context(histories, shifts))

    def log_probabilities(
        self,
        tokens: np.ndarray,
        histories: np.ndarray,
        shifts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each token's natural log-probability, normalised over the whole vocabulary."""
        result, width = np.empty(len(tokens)), self._width
        group_dtype = np.min_scalar_type(self.padding // width)
        histories = np.ascontiguousarray(histories)
        shifts = None if shifts is None else np.ascontiguousarray(shifts)
        for start in range(0, len(tokens), _SCORING_BATCH_SIZE):
            chunk = tokens[start : start + _SCORING_BATCH_SIZE]
            order = start + np.argsort(
                (chunk // width).astype(group_dtype), kind="stable"
            )
            for offset in range(0, len(order), _LOGIT_COLUMNS):
                batch_idx = order[offset : offset + _LOGIT_COLUMNS]
                batch_shifts = (
                    None if shifts is None else shifts.take(batch_idx, axis=0)
                )
                predicted = self.predict(
                    histories.take(batch_idx, axis=0), batch_shifts
                )
                levels = self._paths.take(tokens.take(batch_idx), axis=0).T
                log_probs = [self._log_choices(level, predicted) for level in levels]
                result[batch_idx] = np.sum(log_probs, axis=0, dtype=float)
        return result

    def context_gradients(
        self,
        tokens: np.ndarray,
        histories: np.ndarray,
        shifts: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood with respect to ``shifts``."""
        outcomes = self._draw(tokens, rng)
        predicted = self.predict(histories, shifts)
        _, grad_pred = self._contrast(self.table, self._log_noise, outcomes, predicted)
        return (grad_pred @ self.table[self._mixers :].T).reshape(shifts.shape)

    def _context(
        self, histories: np.ndarray, shifts: np.ndarray | None = None
    ) -> np.ndarray:
        context = self.table.take(self._inputs + histories, axis=0)
        if shifts is not None:
            context += shifts
        return context.reshape(-1, len(self.table) - self._mixers)

    def _mix(self, context: np.ndarray) -> np.ndarray:
        predicted = context @ self.table[self._mixers :]
        predicted[:, -1] = 1
        return predicted

    def _log_choices(self, outcomes: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        """Return each outcome's log-probability within its group. Groups should be contiguous."""
        width = self._width
        groups, members = np.divmod(outcomes, width)
        logits = np.empty((width, len(outcomes)), np.float32)
        for group, span in iter_key_runs(groups):
            vectors = self.table[group * width : (group + 1) * width]
            np.matmul(vectors, predicted[span].T, out=logits[:, span])
        return _column_log_softmax(logits, members)

    def _draw(self, tokens: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return each token's target outcomes, followed by noise samples from the same groups."""
        targets = self._paths.take(tokens, axis=0)
        groups = np.repeat(targets // self._width, self.settings.noise_samples, axis=1)
        draws = rng.integers(self._noise.shape[1], size=groups.shape, dtype=np.int32)
        noise = groups * self._width + self._noise.take(
            groups * self._noise.shape[1] + draws
        )
        return np.hstack([targets, noise])

    def _contrast(
        self,
        table: np.ndarray,
        log_noise: np.ndarray,
        outcomes: np.ndarray,
        predicted: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return NCE errors and the gradient for ``predicted``. Outcomes index both tables."""
        errors = np.empty(outcomes.shape, np.float32)
        grad_pred = np.empty_like(predicted)
        log_samples = np.float32(math.log(self.settings.noise_samples))
        for start in range(0, len(outcomes), _CONTRASTIVE_BATCH_SIZE):
            span = slice(start, start + _CONTRASTIVE_BATCH_SIZE)
            vectors = table.take(outcomes[span], axis=0)
            logits = np.einsum("bkd,bd->bk", vectors, predicted[span])
            logits -= log_noise.take(outcomes[span]) + log_samples
            errors[span] = -0.5 - 0.5 * np.tanh(logits / 2)
            errors[span, : self._paths.shape[1]] += 1
            np.matmul(errors[span, None], vectors, out=grad_pred[span, None])
        grad_pred[:, -1] = 0
        return errors, grad_pred

    def _step(
        self, tokens: np.ndarray, histories: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one NCE step, contrasting each target class and token with noise from its group."""
        learning_rate = self.settings.learning_rate
        position_rows = np.arange(self._mixers, len(self.table))
        projection = _SparseUpdate(self.table, position_rows)
        inputs = _SparseUpdate(self.table, self._inputs + histories)
        outputs = _SparseUpdate(self.table, self._draw(tokens, rng))
        context = inputs.vectors.take(inputs.slots, axis=0).reshape(len(tokens), -1)
        predicted = self._mix(context)
        log_noise = self._log_noise.take(outputs.rows)
        errors, grad_pred = self._contrast(
            outputs.vectors, log_noise, outputs.slots, predicted
        )
        outputs.add_products(errors, predicted)
        inputs.add(grad_pred @ projection.vectors.T)
        projection.add(context.T @ grad_pred)
        for update in (outputs, inputs, projection):
            update.apply(self._squares, learning_rate)


class _SparseUpdate:
    """Accumulates one step's gradients for selected table rows, using a deduplicated copy of them.

    ``vectors`` is the copy, ``rows`` holds its table indices, and ``slots`` maps input rows to it.
    """

    def __init__(self, table: np.ndarray, rows: np.ndarray) -> None:
        flat_rows = rows.ravel().astype(np.intp)
        positions = np.arange(rows.size, dtype=np.int32)
        slots = np.empty(flat_rows.max() + 1, np.int32)
        slots[flat_rows] = positions
        self.rows = flat_rows.compress(slots.take(flat_rows) == positions)
        slots[self.rows] = positions[: len(self.rows)]
        self.slots = slots.take(flat_rows).astype(np.intp).reshape(rows.shape)
        self.vectors = table.take(self.rows, axis=0)
        self._table = table
        # Viewing float pairs as complex numbers accumulates two columns in one operation.
        columns = self.vectors.view(
            np.float32 if table.shape[1] % 2 else np.complex64
        ).T
        self._sums = np.zeros(columns.shape, columns.dtype)

    def add(self, gradients: np.ndarray, span: slice = slice(None)) -> None:
        """Accumulate one gradient per input row, optionally restricted to the rows in ``span``."""
        slots = self.slots[span].ravel()
        gradients = np.ascontiguousarray(gradients, np.float32).reshape(len(slots), -1)
        for sums, column in zip(self._sums, gradients.view(self._sums.dtype).T):
            np.add.at(sums, slots, column)

    def add_products(self, factors: np.ndarray, vectors: np.ndarray) -> None:
        """Accumulate ``factors[b, k] * vectors[b]`` for input row ``[b, k]``."""
        for start in range(0, len(vectors), _SUM_BATCH_SIZE):
            span = slice(start, start + _SUM_BATCH_SIZE)
            self.add(np.einsum("bk,bd->bkd", factors[span], vectors[span]), span)

    def apply(self, sum_squares: np.ndarray, learning_rate: float) -> None:
        """Apply the accumulated gradients to the table in place, using row-wise AdaGrad."""
        step = np.ascontiguousarray(self._sums.T).view(np.float32)
        sum_squares[self.rows] = total = sum_squares.take(self.rows) + np.einsum(
            "rd,rd->r", step, step
        )
        step *= (learning_rate / np.sqrt(total))[:, None]
        step += self.vectors
        row_dtype = f"V{step[0].nbytes}"
        self._table.view(row_dtype).put(self.rows, step.view(row_dtype))


def apply_adagrad_step(
    table: np.ndarray,
    sum_squares: np.ndarray,
    rows: np.ndarray,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    """Update ``rows`` in place using row-wise AdaGrad. Gradients for duplicate rows are summed."""
    update = _SparseUpdate(table, rows)
    update.add(gradients)
    update.apply(sum_squares, learning_rate)


def log_softmax(
    outcomes: np.ndarray, predicted: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-probability of each predicted vector's target among ``outcomes``."""
    result = np.empty(len(targets))
    for start in range(0, len(targets), _LOGIT_COLUMNS):
        span = slice(start, start + _LOGIT_COLUMNS)
        result[span] = _column_log_softmax(outcomes @ predicted[span].T, targets[span])
    return result


def _column_log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's log-softmax at its target row. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits.take(
        targets * len(targets) + np.arange(len(targets))
    ).astype(float)
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over runs of consecutive equal keys as ``(key, slice)`` pairs."""
    starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()][: len(keys)]
    return zip(keys[starts].tolist(), map(slice, starts, [*starts[1:], len(keys)]))


def _build_noise_tables(probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build per-group sampling tables approximating ``probs``, with exact log-probabilities."""
    n_groups, width = probs.shape
    n_draws = width * _NOISE_DRAWS_PER_OUTCOME
    quantiles = (np.arange(n_draws - width) + 0.5) / (n_draws - width)
    weighted_draws = np.array(
        [np.searchsorted(np.cumsum(row)[:-1], quantiles) for row in probs]
    )
    uniform_draws = np.tile(np.arange(width), (n_groups, 1))
    table = np.hstack([weighted_draws, uniform_draws])
    draw_counts = np.bincount((table + width * np.arange(n_groups)[:, None]).ravel())
    return table.astype(np.uint8), np.log(draw_counts / n_draws).astype(np.float32)
