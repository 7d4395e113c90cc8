"""Test PII patterns against reference regexes and the tagger against held-out examples.

All addresses, numbers and keys are synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text
from wiredesk.llm import pii, plans
from wiredesk.llm.lstm_crf import LstmCrf
from wiredesk.llm.pii import PiiTagger
from wiredesk.llm.pii_examples import generate_labelled_examples
from wiredesk.llm.pii_patterns import find_pattern_spans

FAKE_SECRET_KEY = "9f2c41d07be6a3558c1e04fb72d9a6e310c5b874"


@pytest.fixture(scope="module")
def tagger():
    return PiiTagger.fit(
        generate_labelled_examples([generate_text(seed) for seed in range(50)], 8000)
    )


def expected_pattern_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_card_number(candidate):
        doubled = [
            digit << (position % 2)
            for position, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return (
            12 <= len(doubled) <= 19
            and sum(n // 10 + n % 10 for n in doubled) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng, kinds = random.Random(9), set()
    fragments = [
        *"0149.. -+@a_(é",
        "255.",
        "256",
        "00.",
        "a@b.c",
        "4242 4242 4242",
        "1.2.3",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        assert find_pattern_spans(text) == expected_pattern_spans(text), text
        kinds.update(span.kind for span in find_pattern_spans(text))
    assert len(kinds) == 4
    assert find_pattern_spans("7" * 300_000 + " @ " + "1." * 3 + "9" * 10_000) == []


def test_gradients_and_decoding_match_brute_force():
    rng = np.random.default_rng(0)
    network = LstmCrf(symbols=4, tags=2, hidden=3, embedding=2, seed=0)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    symbols = rng.integers(4, size=(5, 1))
    tags = rng.integers(2, size=(5, 1))
    loss, gradients = network.loss_and_gradients(symbols, tags)
    for name, weights in network.weights.items():
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numerical_gradient = (
                network.loss_and_gradients(symbols, tags)[0] - loss
            ) / 1e-6
            weights[index] -= 1e-6
            assert gradients[name][index] == pytest.approx(numerical_gradient, abs=1e-4)
    paths = np.array(list(np.ndindex((2,) * 5)))[:, :, None]
    losses = np.array([network.loss_and_gradients(symbols, path)[0] for path in paths])
    assert np.exp(-losses).sum() == pytest.approx(1)
    assert np.array_equal(network.decode(symbols), paths[losses.argmin()])


def test_held_out_precision_and_recall_by_character(tagger):
    examples = generate_labelled_examples(
        [generate_text(99, 2000, lang="de")], 500, seed=1
    )
    predicted_spans = tagger.spans([text for text, _ in examples])
    predicted_chars, labelled_chars = (
        {
            (n, offset)
            for n, spans in enumerate(spans_by_text)
            for span in spans
            for offset in range(*span[1:3])
        }
        for spans_by_text in (predicted_spans, [spans for _, spans in examples])
    )
    assert len(predicted_chars & labelled_chars) > 0.95 * max(
        len(predicted_chars), len(labelled_chars)
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    starts = range(380, 470)
    texts = [
        f'{generate_text(1)[: start - 10]} token = "{FAKE_SECRET_KEY}" {generate_text(2)}'
        for start in starts
    ]
    assert tagger.spans(texts) == [
        [("secret", start, start + 40, False)] for start in starts
    ]


class StubUppercaseTagger:
    """Stub network that tags uppercase letters and PII trigger characters, and counts decoded windows."""

    windows = 0

    def decode(self, symbols):
        self.windows += symbols.shape[1]
        return np.isin(symbols, pii._symbols("A0@(")) * (
            1 + pii.PII_KINDS.index("secret")
        )


def predict_spans_on_all_windows(network, texts):
    windows_by_text = [pii._sliding_windows(text) for text in texts]
    core_tags = network.decode(np.concatenate(windows_by_text).T.copy())[
        pii._MARGIN : -pii._MARGIN
    ].T
    tags_by_text = np.split(
        core_tags, np.cumsum([len(windows) for windows in windows_by_text])
    )
    return [
        pii._reconcile_spans(text, tags.ravel()[: len(text)])
        for text, tags in zip(texts, tags_by_text)
    ]


def test_spans_match_decoding_all_windows(tagger):
    rng = random.Random(4)
    fragments = [
        *"7@([",
        "A" * 20,
        "A" * 1000,
        FAKE_SECRET_KEY,
        "(415) 555-0134",
        "é📰 ",
        generate_text(1, 40),
        generate_text(2),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(200)]
    tokens = ["1AAAAAAA", "AAAAAAA1"]
    texts += [
        f"{generate_text(1)[:start]}{token} {generate_text(2)}"
        for start in range(438, 450)
        for token in tokens
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS] * 2
    for network in (tagger.network, StubUppercaseTagger()):
        assert PiiTagger(network).spans(texts) == predict_spans_on_all_windows(
            network, texts
        )


def test_windows_without_pii_candidates_are_not_decoded():
    network = StubUppercaseTagger()
    clean_text = generate_text(1, 5000).lower()
    assert PiiTagger(network).spans([clean_text, ""]) == [[], []]
    spans = PiiTagger(network).spans(
        [clean_text, f"{clean_text[:1000]}ABCDEF12{clean_text}"]
    )
    assert (spans, network.windows) == ([[], [("secret", 1000, 1008, False)]], 1)


def test_redact_masks_pii_and_preserves_clean_texts(spark, tagger):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 5000,
        "On 2024-03-01, version 2.0 cost $1,299.00.",
    ]
    long_text = generate_text(3, 40_000)
    cases = {
        "Call (415) 555-0134 or mail jo@example.com now": "Call [PHONE] or mail [EMAIL] now",
        f"{long_text} 1234567812345678": f"{long_text} [CARD]",
    }
    docs = documents(spark, [*clean_texts, *cases]).withColumn("pii", lit("clash"))
    assert [row.text for row in collect_sorted(tagger.redact(docs))] == [
        *clean_texts,
        *cases.values(),
    ]
    assert [len(row.pii) for row in collect_sorted(tagger.find(docs))] == [0] * len(
        clean_texts
    ) + [2, 1]


def test_report_includes_all_pattern_matches_and_ignores_plain_prose(spark, sample_dir):
    docs = collect_sorted(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    for doc, row in zip(
        docs, collect_sorted(plans.personal_data_report(spark, sample_dir)), strict=True
    ):
        spans = sorted(expected_pattern_spans(doc.text), key=lambda span: span[1])
        base_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        kinds = [span[0] for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ["email", "ip", "card", "phone"]))
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(re.search("[0-9]{2}", doc.text))
