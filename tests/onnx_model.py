"""Build a minimal test model directory with an ONNX graph that sums lexicon weights."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

# Neutral comes first so that ties resolve to it, matching the lexicon scorer.
LABELS = ("neutral", "positive", "negative")
_FLOAT, _INT64, _INT_ATTRIBUTE = 1, 7, 2


def _encode_varint(value: int) -> bytes:
    low_bits, high_bits = value & 0x7F, value >> 7
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode a protobuf message manually, since the ``onnx`` package is not installed."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _build_sum_model(weights: np.ndarray) -> bytes:
    """Build a serialised ONNX model that computes ``logits = weights[input_ids].sum(axis=1)``."""

    def encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
        shape = [(1, n) for n in values.shape]
        return _encode_message(*shape, (2, data_type), (8, name), (9, values.tobytes()))

    def encode_value_info(name: str, data_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, data_type)))))
        )

    keepdims_attr = _encode_message((1, "keepdims"), (3, 0), (20, _INT_ATTRIBUTE))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "weights"), (1, "input_ids"), (2, "rows"), (4, "Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, "rows"),
                (1, "axes"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "word_weights"),
        (5, encode_tensor("weights", _FLOAT, weights.astype("<f4"))),
        (5, encode_tensor("axes", _INT64, np.array([1], "<i8"))),
        (11, encode_value_info("input_ids", _INT64)),
        (12, encode_value_info("logits", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def export_model(lexicon: list[tuple], model_dir: Path) -> str:
    """Export a model from ``(word, positive, neutral, negative)`` rows and return its directory."""
    vocabulary = {"[UNK]": 0} | {entry[0]: i for i, entry in enumerate(lexicon, 1)}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    token_pattern = Regex(r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*")
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        token_pattern, "removed", invert=True
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    rows = [(neutral, positive, negative) for _, positive, neutral, negative in lexicon]
    weights = np.array([(0, 0, 0), *rows])
    (model_dir / "model.onnx").write_bytes(_build_sum_model(weights))
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(LABELS))})
    )
    return str(model_dir)
