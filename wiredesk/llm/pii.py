"""Detect and redact PII with a character-level BiLSTM-CRF and validated regex patterns.

The tagger processes texts in overlapping windows. Each character is tagged by the window that
gives it the most context, and spans are then built over the full text so they can cross window
boundaries. A window is skipped only if none of its tags could become part of a span, so the
result is the same as tagging every character. Texts are never shuffled.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from wiredesk.llm.arrays import slice_by_text_bytes
from wiredesk.llm.columns import with_struct_fields, make_struct, text_or_empty
from wiredesk.llm.lstm_crf import LstmCrf
from wiredesk.llm.pii_examples import generate_labelled_examples
from wiredesk.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans

# Each character class is encoded as one symbol. The first is also the padding symbol. Two extra
# symbols cover the remaining ASCII characters and all non-ASCII characters.
_CHAR_CLASSES = (
    "\n\r\v\f",
    " \t",
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "\"'",
    "([",
    ")]",
    *".,@+-_:=/",
)
_SYMBOLS = np.array(
    [
        *(
            next(
                (i for i, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars),
                len(_CHAR_CLASSES),
            )
            for code in range(128)
        ),
        len(_CHAR_CLASSES) + 1,
    ],
    np.uint8,
)
_WINDOW, _MARGIN = 512, 32
_WINDOW_STRIDE = _WINDOW - 2 * _MARGIN
_WINDOW_BATCH_SIZE = 768
_SLICE_BYTES = 4 << 20
# Predicted spans that are shorter than this, or have no trigger character, are not treated as PII.
_MIN_SPAN_CHARS = 7
_TRIGGER_CHARS = f"{string.digits}@(["
_PASSAGE_CHARS = 1000


@dataclass(frozen=True)
class TrainingConfig:
    """Tagger hyperparameters. Training uses at most ``sample_rows`` rows, sampled by hash."""

    sample_rows: int = 500
    examples: int = 8000
    steps: int = 500
    batch_windows: int = 32
    window_chars: int = 80
    hidden: int = 10
    embedding: int = 6
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class PiiTagger:
    """Detects emails, IP addresses, card numbers, phone numbers and secret keys."""

    network: LstmCrf

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        config: TrainingConfig = TrainingConfig(),
    ) -> "PiiTagger":
        """Train a tagger on texts and their labelled spans."""
        symbols = np.concatenate(
            [np.pad(_symbols(text), _MARGIN // 4) for text, _ in examples]
        )
        tags = np.concatenate(
            [np.pad(_spans_to_tags(*example), _MARGIN // 4) for example in examples]
        )
        train_data = np.pad(
            np.stack([symbols, tags]), [(0, 0), (0, config.window_chars)]
        )
        rng = np.random.default_rng(config.seed)
        batch_starts = rng.integers(
            len(symbols), size=(config.steps, config.batch_windows)
        )
        batches = (
            train_data[:, np.arange(config.window_chars)[:, None] + starts]
            for starts in batch_starts
        )
        dims = (
            len(_CHAR_CLASSES) + 2,
            len(PII_KINDS) + 1,
            config.hidden,
            config.embedding,
        )
        network = LstmCrf(*dims, config.seed)
        decay = np.minimum(1, np.linspace(2, 0.02, config.steps))
        network.fit(batches, config.learning_rate * decay)
        return cls(network)

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        config: TrainingConfig = TrainingConfig(),
    ) -> "PiiTagger":
        """Train without manual labels, using one passage per text from a bounded sample."""
        text = text_or_empty(text_col)
        start = 1 + pmod(F.hash(text), greatest(length(text) - _PASSAGE_CHARS, lit(1)))
        # Prefilter by hash to about twice the sample size, so tasks don't each send a full sample.
        fraction = 2 * config.sample_rows / max(docs.count(), 1)
        candidates_df = docs.where(xxhash64(text) / 2.0**64 + 0.5 <= fraction)
        passages_df = candidates_df.select(
            substring(text, start, _PASSAGE_CHARS).alias("passage")
        )
        sample = (
            passages_df.distinct().orderBy(xxhash64("passage")).take(config.sample_rows)
        )
        passages = [row.passage for row in sample]
        return cls.fit(
            generate_labelled_examples(passages, config.examples, config.seed), config
        )

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``pii`` column of spans with code point offsets, sorted by start and then kind.

        Every pattern match is a span flagged ``by_pattern``; the tagger adds spans that no match
        covers. Null text has no spans. All rows are preserved, including duplicates, empty input
        gives empty output, and an existing ``pii`` column is overwritten.
        """
        fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        spans_type = pa.list_(pa.struct({**fields, "by_pattern": pa.bool_()}))

        @arrow_udf(
            "array<struct<kind string, start long, end long, by_pattern boolean>>"
        )
        def find_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in _iter_text_slices(batches):
                yield pa.array(self.spans(texts), spans_type)

        return with_struct_fields(
            docs, make_struct(pii=find_pii(text_or_empty(text_col)))
        )

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the spans from ``find`` with placeholders like ``[EMAIL]``, preserving nulls."""

        @arrow_udf("string")
        def redact_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in _iter_text_slices(batches):
                yield pa.array(map(_mask_spans, texts, self.spans(texts)), pa.string())

        redacted = redact_pii(text_or_empty(text_col))
        return docs.withColumn(text_col, when(col(text_col).isNotNull(), redacted))

    def spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return the PII spans of each text as (kind, start, end, by_pattern) tuples."""
        candidates = {
            i: text for i, text in enumerate(texts) if _has_trigger_char(text)
        }
        tags = (
            dict(zip(candidates, self._tag(list(candidates.values()))))
            if candidates
            else {}
        )
        return [_reconcile_spans(text, tags.get(i)) for i, text in enumerate(texts)]

    def _tag(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Predict a tag for each character. Spans without a trigger character may be omitted.

        Windows never cross text boundaries, so texts in a batch don't affect each other.
        """
        windows_by_text = [_sliding_windows(text) for text in texts]
        windows = np.concatenate(windows_by_text)
        text_ids = np.repeat(
            np.arange(len(texts)), [len(group) for group in windows_by_text]
        )
        window_tags = np.zeros((len(windows), _WINDOW_STRIDE), np.uint8)
        is_trigger = np.isin(np.arange(_SYMBOLS.max() + 1), _symbols(_TRIGGER_CHARS))
        has_trigger = is_trigger[windows[:, _MARGIN:-_MARGIN]].any(axis=1)
        self._decode(windows, has_trigger, window_tags)
        # A span that reaches a skipped window could be any length, so decode the remaining
        # windows of that text too.
        reaches_skipped = (window_tags[:-1, -1] > 0) & ~has_trigger[1:] | (
            window_tags[1:, 0] > 0
        ) & ~has_trigger[:-1]
        incomplete_ids = text_ids[1:][reaches_skipped & (text_ids[1:] == text_ids[:-1])]
        self._decode(
            windows, np.isin(text_ids, incomplete_ids) & ~has_trigger, window_tags
        )
        tags_by_text = np.split(
            window_tags, np.cumsum([len(group) for group in windows_by_text])
        )
        return [tags.ravel()[: len(text)] for text, tags in zip(texts, tags_by_text)]

    def _decode(
        self, windows: np.ndarray, mask: np.ndarray, window_tags: np.ndarray
    ) -> None:
        """Decode the windows selected by ``mask`` into ``window_tags``, excluding their margins."""
        indices = np.flatnonzero(mask)
        for start in range(0, len(indices), _WINDOW_BATCH_SIZE):
            batch = indices[start : start + _WINDOW_BATCH_SIZE]
            window_tags[batch] = self.network.decode(windows[batch].T.copy())[
                _MARGIN:-_MARGIN
            ].T


def _has_trigger_char(text: str) -> bool:
    return any(char in text for char in _TRIGGER_CHARS)


def _iter_text_slices(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    for texts in batches:
        for row_slice in slice_by_text_bytes(texts, _SLICE_BYTES, row_cost=_WINDOW):
            yield texts[row_slice].to_pylist()


def _symbols(text: str) -> np.ndarray:
    return _SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")


def _spans_to_tags(text: str, spans: Sequence[Span]) -> np.ndarray:
    tags = np.zeros(len(text), np.uint8)
    for kind, start, end in spans:
        tags[start:end] = 1 + PII_KINDS.index(kind)
    return tags


def _sliding_windows(text: str) -> np.ndarray:
    n_windows = max(1, -(-len(text) // _WINDOW_STRIDE))
    padded = np.zeros(n_windows * _WINDOW_STRIDE + 2 * _MARGIN, np.uint8)
    padded[_MARGIN : _MARGIN + len(text)] = _symbols(text)
    return sliding_window_view(padded, _WINDOW)[::_WINDOW_STRIDE]


def _reconcile_spans(
    text: str, tags: np.ndarray | None
) -> list[tuple[str, int, int, bool]]:
    """Combine pattern matches with predicted spans, giving each prediction its most common tag."""
    spans = [(*span, True) for span in find_pattern_spans(text)]
    if tags is not None and tags.any():
        matched = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            matched[start:end] = True
        boundaries = np.flatnonzero(np.diff(tags > 0, prepend=False, append=False))
        spans += [
            (PII_KINDS[np.bincount(tags[start:end]).argmax() - 1], start, end, False)
            for start, end in boundaries.reshape(-1, 2).tolist()
            if np.count_nonzero(~matched[start:end]) >= _MIN_SPAN_CHARS
            and _has_trigger_char(text[start:end])
        ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Replace spans with placeholders, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
