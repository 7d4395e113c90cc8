"""A bidirectional LSTM with a CRF layer (Lample et al., 2016), trained and decoded in NumPy.

Every array has positions on the first axis and sequences on the last, so that each step of the
recurrence is one matrix product over all sequences and both directions.
"""

from collections.abc import Iterable

import numpy as np

_ADAM_DECAYS = (0.9, 0.99)
_MAX_GRADIENT_NORM = 5.0


class LstmCrf:
    """A BiLSTM-CRF sequence tagger for symbol arrays of shape (positions, sequences)."""

    def __init__(
        self, symbols: int, tags: int, hidden: int, embedding: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        self._hidden = hidden
        # Each step's input is the previous hidden state, the symbol embedding and a 1 for the bias.
        # Gate order: input, forget, output, candidate.
        gates = rng.normal(0, 0.25, (2, 4 * hidden, hidden + embedding + 1))
        gates[:, hidden : 2 * hidden, -1] = 1.5
        weights = {
            "embedding": rng.normal(0, 1, (embedding, symbols)),
            "gates": gates,
            "emission": rng.normal(0, 0.2, (2, tags, hidden)),
            "bias": np.zeros((tags, 1)),
            "transition": np.zeros((tags, tags)),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Take one Adam step per batch of (symbols, tags), at the given learning rates."""
        beta1, beta2 = _ADAM_DECAYS
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
            _, gradients = self.loss_and_gradients(*batch)
            norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients.values())
            )
            for name, gradient in gradients.items():
                gradient = gradient / max(1.0, norm / _MAX_GRADIENT_NORM)
                first_moments[name] = (
                    beta1 * first_moments[name] + (1 - beta1) * gradient
                )
                second_moments[name] = (
                    beta2 * second_moments[name] + (1 - beta2) * gradient**2
                )
                scale = np.sqrt(second_moments[name] / (1 - beta2**step)) + 1e-8
                self.weights[name] -= (
                    learning_rate * first_moments[name] / (1 - beta1**step) / scale
                )

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most probable tag sequences using Viterbi decoding."""
        scores = self.emissions(symbols)
        transition = self.weights["transition"]
        for t in range(1, len(scores)):
            scores[t] += (scores[t - 1][:, None] + transition[:, :, None]).max(axis=0)
        tags = np.empty(symbols.shape, np.uint8)
        tags[-1] = scores[-1].argmax(axis=0)
        for t in range(len(scores) - 2, -1, -1):
            tags[t] = (scores[t] + transition.take(tags[t + 1], axis=1)).argmax(axis=0)
        return tags

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return (positions, tags, sequences) scores. ``cache`` collects values for backprop."""
        weights, n_hidden = self.weights, self._hidden
        seq_len, batch_size = symbols.shape
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call computes all four gates.
        scaled_weights = weights["gates"].copy()
        scaled_weights[:, : 3 * n_hidden] /= 2
        inputs = np.zeros(
            (2, scaled_weights.shape[2], batch_size), scaled_weights.dtype
        )
        inputs[:, -1] = 1
        cell = np.zeros((2, n_hidden, batch_size), scaled_weights.dtype)
        scores = np.tile(weights["bias"], (seq_len, 1, batch_size))
        for t in range(seq_len):
            for direction, pos in enumerate((t, -1 - t)):
                weights["embedding"].take(
                    symbols[pos], 1, inputs[direction, n_hidden:-1], "clip"
                )
            gates = scaled_weights @ inputs
            np.tanh(gates, out=gates)
            gates[:, : 3 * n_hidden] += 1
            gates[:, : 3 * n_hidden] *= 0.5
            i_gate, f_gate, o_gate, candidate = gates.reshape(
                2, 4, n_hidden, batch_size
            ).swapaxes(0, 1)
            prev_cell = cell
            cell = f_gate * cell + i_gate * candidate
            tanh_cell = np.tanh(cell)
            if cache is not None:
                cache.append(
                    (
                        inputs.copy(),
                        i_gate,
                        f_gate,
                        o_gate,
                        candidate,
                        prev_cell,
                        tanh_cell,
                    )
                )
            forward, backward = weights["emission"] @ np.multiply(
                o_gate, tanh_cell, inputs[:, :n_hidden]
            )
            scores[t] += forward
            scores[-1 - t] += backward
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean negative log-likelihood of the tag sequences and the weight gradients."""
        weights = self.weights
        n_hidden = self._hidden
        cache = []
        scores = self.emissions(symbols, cache)
        loss, grad_scores, grad_transition = _crf_loss(
            scores, weights["transition"], tags
        )
        grad_scores = grad_scores.astype(scores.dtype)
        inputs, i_gate, f_gate, o_gate, candidate, prev_cell, tanh_cell = map(
            np.stack, zip(*cache)
        )
        grad_by_direction = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_outputs = weights["emission"].mT @ grad_by_direction
        dhidden_dcell = o_gate * (1 - tanh_cell**2)
        gate_derivatives = [
            candidate * i_gate * (1 - i_gate),
            prev_cell * f_gate * (1 - f_gate),
            tanh_cell * o_gate * (1 - o_gate),
            i_gate * (1 - candidate**2),
        ]
        grad_gates = np.concatenate(gate_derivatives, axis=2)
        grad_inputs = np.empty_like(inputs)
        grad_hidden = grad_cell = 0
        for t in reversed(range(len(symbols))):
            grad_hidden = grad_hidden + grad_outputs[t]
            grad_cell = grad_cell + grad_hidden * dhidden_dcell[t]
            grad_gates[t] *= np.concatenate(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
            )
            grad_inputs[t] = weights["gates"].mT @ grad_gates[t]
            grad_hidden = grad_inputs[t, :, :n_hidden]
            grad_cell = grad_cell * f_gate[t]
        grad_embedded = (
            grad_inputs[:, 0, n_hidden:-1] + grad_inputs[::-1, 1, n_hidden:-1]
        )
        one_hot = np.eye(weights["embedding"].shape[1], dtype=scores.dtype)[symbols]
        return loss, {
            "embedding": (grad_embedded @ one_hot).sum(axis=0),
            "gates": (grad_gates @ inputs.mT).sum(axis=0),
            "emission": (grad_by_direction @ (o_gate * tanh_cell).mT).sum(axis=0),
            "bias": grad_scores.sum(axis=(0, 2))[:, None],
            "transition": grad_transition,
        }


def _crf_loss(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean loss and its score and transition gradients, by scaled forward-backward."""
    seq_len, n_tags, batch_size = scores.shape
    exp_scores = np.exp(scores, dtype=float)
    exp_trans = np.exp(transition, dtype=float)
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    scale = np.empty((seq_len, 1, batch_size))
    for t in range(seq_len):
        unscaled_alpha = exp_scores[t] * (exp_trans.T @ alpha[t - 1] if t else 1)
        scale[t] = unscaled_alpha.sum(axis=0)
        alpha[t] = unscaled_alpha / scale[t]
    exp_scores /= scale
    for t in range(seq_len - 1, 0, -1):
        beta[t - 1] = exp_trans @ (exp_scores[t] * beta[t])
    one_hot = np.eye(n_tags)[tags].mT
    observed_trans = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_trans = exp_trans * (alpha[:-1] @ (exp_scores * beta)[1:].mT).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (scores * one_hot).sum()
        - (transition * observed_trans).sum()
    )
    return (
        loss / batch_size,
        (alpha * beta - one_hot) / batch_size,
        (expected_trans - observed_trans) / batch_size,
    )
