"""Tests for JSON event decoding and gateway validation.

The malformed payloads here are synthetic.
"""

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import (
    NOON,
    at,
    body,
    sort_rows,
    make_topic_record,
    collect_rows,
    uuid,
)
from wiredesk import schemas
from wiredesk.functions.json_text import event_to_json
from wiredesk.operators import admission, decode
from wiredesk.operators.delivery import detect_schema_drift
from wiredesk.plans.topic import NEW_FIELDS
from wiredesk.sinks.table import as_struct

NULL_EVENT = (None, None, None, None)


def topic(spark, payloads):
    records = [
        make_topic_record(offset, payload) for offset, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(records, schemas.TOPIC_RECORD)


def posted(spark, bodies):
    return spark.createDataFrame(
        [(n, NOON, "a", b) for n, b in enumerate(bodies)], schemas.REQUEST
    )


def decoded(spark, payloads):
    return [
        row[2:]
        for row in collect_rows(decode.decode_with_status(topic(spark, payloads)))
    ]


def test_decode_requires_single_valid_json_object(spark):
    malformed = [
        " ",
        "null",
        "7",
        '"text"',
        f"[{body()}]",
        body()[:-1],
        '{"id": "cut off after a space ',
        body() + body(),
        f"{body()}, {body()}",
        body() + "]",
        body() + "] ",
        body() + "}",
        body() + ',{"id":"wiredesk:end-of-text"}] junk }',
        "{'id': 'single quotes'}",
        '{"id": "a",}',
        '{"id": NaN}',
        '{"id": "raw\nline break"}',
        b'{"id": "\xff"}',
    ]
    assert decoded(spark, malformed) == [("malformed", *NULL_EVENT)] * len(malformed)
    assert decoded(spark, [None, ""]) == [("empty", *NULL_EVENT)] * 2


def test_fields_are_decoded_independently(spark):
    complete_event = (uuid(1), "ACME gains", "Wire", NOON)
    cases = {
        f" \n{body()}\r\n\t": ("complete", *complete_event),
        body(extra={"id": "inner"}): ("complete", *complete_event),
        body(timestamp="yesterday"): ("incomplete", *complete_event[:3], None),
        body(without=("source",)): ("incomplete", *complete_event[:2], None, NOON),
        body(id=5, headline={"b": [1, None]}, source=True): (
            "complete",
            *("5", '{"b":[1,null]}', "true", NOON),
        ),
        '{"ID": "other case"}': ("incomplete", *NULL_EVENT),
        '{"id": "first", "id": "last"}': ("incomplete", "last", None, None, None),
    }
    assert decoded(spark, cases) == list(cases.values())


def test_numbers_in_string_fields_preserve_formatting(spark):
    cases = {
        "12345678901234567890.123": "12345678901234567890.123",
        "1e400": "1e400",
        "-1.50": "-1.50",
        '[ 1E3, {"a \\" 2.0": 0.10} ]': '[1E3,{"a \\" 2.0":0.10}]',
        '"2.5 \\"million\\""': '2.5 "million"',
    }
    actual = decoded(
        spark, [f'{{"x": -7.0, "headline": {raw_value}}}' for raw_value in cases]
    )
    assert [row[2] for row in actual] == list(cases.values())


def test_added_fields_are_null_on_type_mismatch(spark):
    cases = {
        body(lang="en", origin={"id": "inner", "hops": 2}): ("en", "inner", 2),
        body(lang=[1], origin={"id": 1.5, "hops": "2"}): ("[1]", "1.5", None),
        body(origin={"hops": 2**63}): (None, None, None),
        body(origin={"hops": 2.0}): (None, None, None),
        body(lang="de", origin='{"id": "text", "hops": 2}'): ("de", None, None),
        body(origin=[{"hops": 2}]): (None, None, None),
        body(lang="en")[:-1]: (None, None, None),
    }
    json_df = spark.createDataFrame(enumerate(cases), "n int, text string")
    result_df = decode.with_fields(json_df, col("text"), as_struct(NEW_FIELDS))
    assert [row[2:] for row in collect_rows(result_df)] == list(cases.values())


def test_timestamps_parse_from_iso_strings_or_integer_epoch_seconds(spark):
    cases = {
        "2025-03-10T12:00:00": NOON,
        "2025-03-10 12:00:00.000001": at(microseconds=1),
        "2025-03-10T17:30:00.5+05:30": at(seconds=0.5),
        "2025-03-10T07:00:00-0500": NOON,
        "2025-03-10T12:00Z": NOON,
        1741608000: NOON,
        -1: datetime(1969, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            ["2025", "12:00:00", "2025-02-30T00:00:00Z", "1741608000", "now", ""]
        ),
        **dict.fromkeys([" 2025-03-10T12:00:00Z", 1741608000.5, 10**30, True, None]),
    }
    actual = decoded(spark, [body(timestamp=raw_value) for raw_value in cases])
    assert [row[-1] for row in actual] == list(cases.values())


def test_gateway_reports_all_validation_errors(spark):
    cases = {
        body(): None,
        body(source="", headline=" 7 ", extra=[1]): None,
        body(headline="[1]", source="true", id="1" * 32): None,
        None: "body",
        "[]": "body",
        "{}": "id:missing,headline:missing,source:missing,timestamp:missing",
        body(id=int("1" * 32)): "id:invalid",
        body(id=None, without=("source",)): "id:invalid,source:missing",
        body(headline="\u00a0\u2003\n"): "headline:invalid",
        body(headline=[1], source=True): "headline:invalid,source:invalid",
        body(source=-1.5e300, timestamp="soon"): "source:invalid,timestamp:invalid",
    }
    actual = collect_rows(
        admission.validate(posted(spark, cases)), "request_id", "reasons"
    )
    assert [reasons for _, reasons in actual] == list(cases.values())


def test_accepts_first_valid_request_per_canonical_id(spark):
    bodies = [body(1, headline=""), body(1, id=uuid(1).upper()), body(1), body(2)]
    known_ids_df = spark.createDataFrame([(uuid(2),)], "id string")
    validated_df = admission.validate(posted(spark, bodies))
    duplicates_df = admission.find_duplicate_requests(
        validated_df, admission.find_accepted_requests(validated_df, known_ids_df)
    )
    replies_df = admission.replies(admission.with_outcome(validated_df, duplicates_df))
    statuses = collect_rows(replies_df, "status_code", "details")
    assert statuses == [(200, None)] * 3 + [(422, "headline:invalid")]
    assert collect_rows(replies_df.drop("status_code", "details")) == [
        (0, None, "invalid", "rejected", "Validation error"),
        (
            1,
            uuid(1),
            "accepted",
            "accepted",
            f"Event with id {uuid(1)} accepted and stored.",
        ),
        (
            2,
            uuid(1),
            "duplicate",
            "rejected",
            f"Duplicate event with id {uuid(1)} rejected.",
        ),
        (
            3,
            uuid(2),
            "duplicate",
            "rejected",
            f"Duplicate event with id {uuid(2)} rejected.",
        ),
    ]


def test_record_with_any_top_level_id_is_readable(spark):
    payloads = ['{"id": null}', '{"id": [1, 2]}', '{"x": {"id": 1}}', "", None]
    actual = collect_rows(
        decode.with_raw_id(topic(spark, payloads)), "record_offset", "id", "readable"
    )
    assert [row[1:] for row in actual] == [
        (None, True),
        ("[1,2]", True),
        *[(None, False)] * 3,
    ]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    payloads = [
        '{"a": 1, "a": "[1]", "": null, "q\\"": {"a": false}, "id": [2], "t": true}'
    ]
    assert collect_rows(
        detect_schema_drift(topic(spark, payloads)), "field", "json_type", "in_schema"
    ) == [
        ("", "null", False),
        ("a", "string", False),
        ("id", "array", True),
        ('q"', "object", False),
        ("t", "boolean", False),
    ]


_TEXT_STRATEGY = st.none() | st.text()
_TIMESTAMP_STRATEGY = st.none() | st.datetimes(
    datetime(1971, 1, 1), datetime(2200, 1, 1)
)


@settings(max_examples=6, deadline=None, database=None)
@given(
    events=st.lists(
        st.tuples(_TEXT_STRATEGY, _TEXT_STRATEGY, _TEXT_STRATEGY, _TIMESTAMP_STRATEGY),
        min_size=25,
        max_size=40,
    )
)
def test_events_round_trip_through_json(spark, events):
    json_df = spark.createDataFrame(events, schemas.EVENT).select(
        event_to_json().alias("text")
    )
    actual = decode.decode_events(json_df, col("text")).collect()
    assert sort_rows(row[1:5] for row in actual) == sort_rows(events)
    for row in actual:
        assert tuple(json.loads(row.text)) == schemas.EVENT_FIELDS
        assert "\n" not in row.text
