"""A minimal ONNX sentiment classifier for tests, whose logits count one token per label."""

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

# The padding token (id 0) is weighted so that unmasked padding forces a negative prediction.
_LOGITS = {
    "[PAD]": [0, 99, 0],
    "[UNK]": [0, 0, 0.01],
    "gains": [1, 0, 0],
    "sinks": [0, 1, 0],
}
_LABELS = {0: "Positive", 1: "Negative", 2: "Neutral"}
_FLOAT, _INT64 = 1, 7


def write_model(model_dir: Path) -> str:
    """Write the model with its tokenizer and labels, and return the model's path."""
    tokenizer = Tokenizer(
        WordLevel({token: token_id for token_id, token in enumerate(_LOGITS)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(json.dumps({"id2label": _LABELS}))
    graph = _encode_message(
        (1, _encode_node("Gather", ["table", "input_ids"], "per_token")),
        (1, _encode_node("Gather", ["off_on", "attention_mask"], "mask")),
        (1, _encode_node("Mul", ["per_token", "mask"], "masked")),
        (1, _encode_node("ReduceSum", ["masked", "token_axis"], "summed")),
        (1, _encode_node("Squeeze", ["summed", "token_axis"], "logits")),
        (2, "tiny"),
        (
            5,
            _encode_tensor(
                "table", np.array(list(_LOGITS.values()), np.float32), _FLOAT
            ),
        ),
        (5, _encode_tensor("off_on", np.array([[0], [1]], np.float32), _FLOAT)),
        (5, _encode_tensor("token_axis", np.array([1], np.int64), _INT64)),
        (11, _encode_value_info("input_ids", _INT64)),
        (11, _encode_value_info("attention_mask", _INT64)),
        (12, _encode_value_info("logits", _FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    return str(model_dir / "model.onnx")


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_message(*[(1, name) for name in inputs], (2, output), (4, op_type))


def _encode_tensor(name: str, values: np.ndarray, data_type: int) -> bytes:
    dims = [(1, size) for size in values.shape]
    return _encode_message(*dims, (2, data_type), (8, name), (9, values.tobytes()))


def _encode_value_info(name: str, data_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, data_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (ONNX schema field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            content = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(content))
                + content
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
