"""Edge-case tests for the column expressions."""

from datetime import date, datetime
from itertools import product

from pyspark.sql.functions import col

from tests.support import NOON, collect_rows, uuid
from wiredesk import schemas
from wiredesk.functions import ids, rules, text, times


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(enumerate(values), f"n int, value {data_type}")
    return [row[1] for row in collect_rows(df.select("n", function(col("value"))))]


def test_uuid_formats_are_validated_and_normalised(spark):
    canonical = uuid(10)
    hex_id = uuid(10).replace("-", "")
    valid = [
        canonical,
        canonical.upper(),
        hex_id,
        f"{{{canonical}}}",
        f"urn:uuid:{canonical}",
        f"URN:UUID:{canonical.upper()}",
    ]
    invalid = [
        None,
        "",
        f" {canonical}",
        f"{canonical}\n",
        canonical[:-1],
        f"{{{hex_id}}}",
        f"urn:uuid:{hex_id}",
        "g" * 32,
    ]
    assert apply_column_function(spark, ids.canonical_uuid, valid + invalid) == [
        canonical
    ] * len(valid) + [None] * len(invalid)
    assert apply_column_function(spark, ids.is_uuid, valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_keywords_keep_punctuation_and_empty_tokens(spark):
    cases = {
        None: None,
        "": [""],
        "A  b ": ["a", "", "b", ""],
        "Up. UP\tq": ["up.", "up\tq"],
    }
    assert apply_column_function(spark, text.keywords, cases) == list(cases.values())


def test_words_are_runs_of_letters_or_digits(spark):
    cases = {
        "$ACME, 4.2% Übernahme": ["ACME", "4", "2", "Übernahme"],
        "a_b📰計画": ["a", "b", "計画"],
    }
    assert apply_column_function(spark, text.words, cases) == list(cases.values())


def test_words_are_not_split_after_non_ascii_letters(spark):
    assert apply_column_function(spark, text.words, ["éa\na 計a 𠮷a"]) == [
        ["éa", "a", "計a", "𠮷a"]
    ]


def test_normalisation_lowercases_and_collapses_whitespace(spark):
    cases = {
        " A  b\tC\u00a0d \u3000e\n": "a b c d e",
        "\u2003": "",
        "a b": "a b",
        None: None,
    }
    assert apply_column_function(spark, text.normalised, cases) == list(cases.values())


def test_dates_and_hours_are_utc_before_and_after_epoch(spark):
    timestamps = [datetime(2025, 3, 9, 0, 30), datetime(1969, 12, 31, 23, 59, 59), None]
    dates = [date(2025, 3, 9), date(1969, 12, 31), None]
    assert (
        apply_column_function(spark, times.utc_date, timestamps, "timestamp") == dates
    )
    assert apply_column_function(spark, times.utc_hour, timestamps, "timestamp") == [
        0,
        23,
        None,
    ]


def test_silver_validity_is_consistent_with_failure_reasons(spark):
    combinations = list(
        product([None, "x"], [None, "", "  ", "ok"], [None, "", "S"], [None, NOON])
    )
    events_df = spark.createDataFrame(combinations, schemas.EVENT)
    validated_rows = events_df.select(
        "*", rules.is_valid_for_silver(), rules.silver_failure_reasons()
    ).collect()
    for _, headline, source, timestamp, is_valid, reasons in validated_rows:
        failures = {
            "headline": not headline,
            "source": source is None,
            "timestamp": not timestamp,
        }
        assert reasons == ",".join(name for name, failed in failures.items() if failed)
        assert is_valid is (reasons == "")
