"""Scorers backed by pretrained language models. Only executors need the model dependencies."""

import json
from itertools import batched
from pathlib import Path

import numpy as np

from wiredesk.operators.python_scorer import Model, PythonScorer

# Hugging Face Hub id of a public language model fine-tuned on financial text.
FINANCIAL_MODEL = "ProsusAI/finbert"


def create_language_model_scorer(model: str = FINANCIAL_MODEL) -> PythonScorer:
    """Create a scorer from an ``.onnx`` file or a ``transformers`` model name or directory."""
    return (
        create_onnx_scorer(model)
        if model.endswith(".onnx")
        else create_transformer_scorer(model)
    )


def create_transformer_scorer(
    model: str = FINANCIAL_MODEL, batch_size: int = 32
) -> PythonScorer:
    """Create a scorer backed by a ``transformers`` text classifier.

    Inputs are never truncated: a text that exceeds the model's maximum length counts as a failure.
    """

    def load_model() -> Model:
        from transformers import pipeline

        classifier = pipeline("text-classification", model=model)
        return lambda texts: [
            prediction["label"].lower()
            for prediction in classifier(texts, batch_size=len(texts))
        ]

    return PythonScorer(load_model, batch_size)


def create_onnx_scorer(
    path: str, max_tokens: int = 512, batch_size: int = 32
) -> PythonScorer:
    """Create a scorer backed by an ONNX classifier, using ``onnxruntime`` and ``tokenizers``.

    ``path`` must be readable on every executor, with ``tokenizer.json`` and ``config.json`` in the
    same directory. Long texts are split into windows whose logits are weighted by token count.
    """
    return PythonScorer(
        lambda: _OnnxClassifier(Path(path), max_tokens, batch_size), batch_size
    )


class _OnnxClassifier:
    def __init__(self, path: Path, max_tokens: int, batch_size: int):
        from onnxruntime import InferenceSession, SessionOptions
        from tokenizers import Tokenizer

        self._labels = json.loads(path.with_name("config.json").read_text())["id2label"]
        self._tokenizer = Tokenizer.from_file(str(path.with_name("tokenizer.json")))
        # Truncated tokens are not lost: they are returned as the encoding's overflowing windows.
        self._tokenizer.enable_truncation(max_tokens)
        self._tokenizer.no_padding()
        options = SessionOptions()
        # Use a single thread, since Spark already runs one Python worker per core.
        options.intra_op_num_threads = 1
        self._session = InferenceSession(path, options)
        self._batch_size = batch_size

    def __call__(self, texts: list[str]) -> list[str]:
        encoded = enumerate(map(self._tokenizer.encode, texts))
        windows = [
            (row_index, window)
            for row_index, encoding in encoded
            for window in (encoding, *encoding.overflowing)
        ]
        scores = np.zeros((len(texts), len(self._labels)))
        for batch in batched(windows, self._batch_size):
            row_indices, encodings = zip(*batch)
            np.add.at(
                scores,
                list(row_indices),
                self._weighted_logits([encoding.ids for encoding in encodings]),
            )
        return [
            self._labels[str(label_id)].lower() for label_id in scores.argmax(axis=1)
        ]

    def _weighted_logits(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([[len(window)] for window in windows])
        attention_mask = np.arange(lengths.max()) < lengths
        input_ids = np.zeros(attention_mask.shape, np.int64)
        input_ids[attention_mask] = np.concatenate(windows)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        input_feed = {
            spec.name: inputs[spec.name] for spec in self._session.get_inputs()
        }
        return self._session.run(None, input_feed)[0] * lengths
