"""Small edge-case input tables with nulls, ties, duplicates and boundary values.

All data is synthetic, including the malformed payloads.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import uuid
from wiredesk.sources.inputs import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
LEXICON = [
    ("gains", 1),
    ("soars", 3),
    ("sinks", -3),
    ("débâcle", -2),
    ("flat", 0),
    ("can't", 2),
]
LISTINGS = [
    ("ACME", "Acme", "Tools"),
    ("BOLT", "Bolt", "Tools"),
    ("CRUX", "Crux", None),
    ("D3", "Dee", "Chips"),
    ("BRK.B", "Never a word", "Chips"),
    ("IDLE", "Idle", "Quiet"),
]
_WORDS = "ACME $ACME BOLT, CRUX D3 acme gains GAINS soars sinks. DÉBÂCLE flat 計画 📰".split()
_EDGE_CASE_HEADLINES = [
    None,
    "",
    " ",
    "\u00a0\u3000",
    'a "b"\r\nc\\',
    "ACME\tgains ",
    "gains " * 600,
]
_SOURCES = ["Wire"] * 4 + ["wire", "Wire ", "Börse", "𝔘", "\uff37", "", None]
_INVALID_PAYLOADS = [
    "",
    "  ",
    "null",
    "[]",
    '[{"id": "a"}]',
    '"x"',
    '{"id": "a',
    '{"id": "a"} x',
    "{}",
]
_TIMESTAMP_JITTER = [timedelta(0)] * 3 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every input table as Parquet; tables without rows are written empty."""
    for name, schema in SCHEMAS.items():
        fields = [column.split() for column in schema.split(",")]
        rows = tables.get(name, [])
        columns = {
            column: pa.array([row[n] for row in rows], _ARROW_TYPES[dtype])
            for n, (column, dtype) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), table_path(str(data_dir), name))
    return data_dir


def generate_edge_case_rows(seed: int, size: int = 300) -> dict[str, list[tuple]]:
    """Generate skewed rows for all tables. One id, one source and one headline each cover about a third."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(*base_times: datetime) -> datetime:
        return (
            choice(base_times)
            + timedelta(minutes=10 * rng.randint(-12, 12))
            + choice(_TIMESTAMP_JITTER)
        )

    def random_event(*base_times: datetime) -> tuple:
        base_id = uuid(choice([0, rng.randrange(40), rng.randrange(size)]))
        id_variants = [
            base_id.upper(),
            base_id.replace("-", ""),
            f"{{{base_id}}}",
            f"urn:uuid:{base_id}",
        ]
        event_id = choice(
            [base_id] * 8
            + [choice(id_variants), choice([None, "", "x", f"{base_id}\n"])]
        )
        phrase = " ".join(rng.choices(_WORDS, k=rng.randint(1, 5)))
        headline = choice(
            [
                "ACME gains",
                "ACME gains",
                phrase,
                phrase,
                phrase,
                choice(_EDGE_CASE_HEADLINES),
            ]
        )
        timestamp = choice(
            [random_timestamp(*base_times)] * 15 + [None, datetime(2001, 1, 1)]
        )
        return event_id, headline, choice(_SOURCES), timestamp

    def random_payload(day: datetime) -> str:
        if rng.random() < 0.08:
            return choice(_INVALID_PAYLOADS)
        *string_fields, timestamp = random_event(day)
        offset_timestamp = (
            timestamp and (timestamp + timedelta(hours=2)).isoformat() + "+02:00"
        )
        raw_timestamp = timestamp and choice(
            [f"{timestamp.isoformat()}Z", str(timestamp), offset_timestamp, 1742256000]
        )
        fields = dict(
            zip(
                ["id", "headline", "source", "timestamp"],
                [*string_fields, raw_timestamp],
            )
        )
        if rng.random() < 0.25:
            fields[choice([*fields, "extra"])] = choice(
                [7, False, "soon", "7", [1], {"z": 1, "id": 2}]
            )
        if rng.random() < 0.05:
            del fields[choice(list(fields))]
        return json.dumps(fields, ensure_ascii=choice([True, False]))

    cutoff = datetime(2025, 3, 10, 14, 30)
    recent_day = datetime(2025, 3, 18)
    history_days = [datetime(2025, 3, day) for day in (3, 4, 5, 6)]
    ingest_times = [cutoff, cutoff, cutoff, datetime(2025, 3, 14)]
    history_events = [random_event(*history_days) for _ in range(size)]
    silver_rows = [
        (*row, row[3].date()) for row in history_events if None not in row[1:]
    ]
    payloads = [
        choice([random_payload(recent_day).encode()] * 30 + [None, b'{"id": "\xff"}'])
        for _ in range(size)
    ]
    labels = ["positive", "negative", "neutral", "unsure", None]

    def sample_unique_ids() -> list[int]:
        return rng.sample(range(65_400, 65_400 + 2 * size), size)

    return {
        "ingest_requests": [
            (
                n,
                random_timestamp(recent_day),
                choice(["a", "b", None]),
                choice([random_payload(recent_day)] * 20 + [None]),
            )
            for n in sample_unique_ids()
        ],
        "topic_records": [
            (
                choice([0, 0, 1, 5]),
                n,
                "news_events",
                random_timestamp(recent_day),
                None,
                payload,
            )
            for n, payload in zip(sample_unique_ids(), payloads)
        ],
        "archive_lines": [
            (
                choice(["a.jsonl", "_b c+d%20=é.jsonl"]),
                n + 1,
                random_payload(recent_day),
            )
            for n in range(size)
        ],
        "bronze_news": [
            (
                n,
                random_timestamp(*ingest_times),
                *random_event(cutoff, cutoff, *history_days),
            )
            for n in sample_unique_ids()
        ],
        "silver_history": silver_rows + silver_rows[:20],
        "labeled_headlines": [
            (n, random_event(cutoff)[1], choice(labels), rng.random() < 0.2)
            for n in sample_unique_ids()
        ],
        "sentiment_lexicon": LEXICON,
        "ticker_symbols": LISTINGS,
    }
