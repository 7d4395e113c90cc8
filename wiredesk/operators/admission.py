"""Gateway admission rules: validate posted events, detect duplicates and build responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    greatest,
    isnull,
    lit,
    split,
    struct,
    when,
)

from wiredesk.functions.ids import canonical_uuid
from wiredesk.functions.json_text import has_field, decode_utf8, is_json_string
from wiredesk.functions.text import has_text
from wiredesk.operators.decode import (
    extract_timestamp,
    with_column_evaluated_once,
    with_parsed_json,
)
from wiredesk.operators.dedup import get_first_per_key, exclude_existing_keys
from wiredesk.schemas import EVENT_FIELDS

ACCEPTED = "accepted"
DUPLICATE = "duplicate"
INVALID = "invalid"

# Response message for each outcome.
MESSAGES = {
    ACCEPTED: "Event with id %s accepted and stored.",
    DUPLICATE: "Duplicate event with id %s rejected.",
    INVALID: "Validation error",
}
OK, UNPROCESSABLE = 200, 422

COUNTERS = "total_requests bigint, accepted_events bigint, rejected_events bigint, duplicate_events bigint"


def validate(requests: DataFrame) -> DataFrame:
    """Add the event columns from each body, with a canonical id, and any rejection ``reasons``.

    ``reasons`` is ``body`` if the body is not a single JSON object. Otherwise it lists every
    failing field, for example ``id:invalid,source:missing``.
    """
    body = col("body")
    headline = _extract_string(body, "headline")
    event = struct(
        _extract_uuid(body).alias("id"),
        when(has_text(col("posted.headline")), headline).alias("headline"),
        _extract_string(body, "source").alias("source"),
        extract_timestamp(body).alias("timestamp"),
    )
    null_checks = {name: col("event")[name].isNull() for name in EVENT_FIELDS}
    field_errors = [
        when(
            is_null,
            when(has_field(body, name), f"{name}:invalid").otherwise(f"{name}:missing"),
        )
        for name, is_null in null_checks.items()
    ]
    reasons = when(col("posted").isNull(), "body").when(
        greatest(*null_checks.values()), concat_ws(",", *field_errors)
    )
    parsed = with_column_evaluated_once(
        with_parsed_json(requests, body), "event", event
    )
    return parsed.select(*requests.columns, "event.*", reasons.alias("reasons"))


def is_valid() -> Column:
    """Return whether a row from ``validate`` passed validation."""
    return col("reasons").isNull()


def clear_valid_bodies(validated: DataFrame) -> DataFrame:
    """Null out the raw body of valid requests, since the event columns make it redundant."""
    return validated.withColumn("body", when(~is_valid(), col("body")))


def find_duplicate_requests(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each valid but unaccepted ``request_id``. This join key is unique, avoiding skew."""
    valid = validated.where(is_valid()).select("request_id")
    return valid.join(accepted.select("request_id"), "request_id", "left_anti")


def find_accepted_requests(validated: DataFrame, known: DataFrame) -> DataFrame:
    """Return the ``request_id`` of the first valid request for each id not in ``known``."""
    first_requests = (
        validated.where(is_valid())
        .groupBy("id")
        .agg(F.min("request_id").alias("request_id"))
    )
    return exclude_existing_keys(first_requests, known, ["id"])


def with_outcome(validated: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add each request's ``outcome``, joining back only the duplicates as the smaller set."""
    flagged = validated.join(
        duplicates.withColumn("_lost", lit(True)), "request_id", "left"
    )
    outcome = (
        when(col("_lost"), DUPLICATE).when(is_valid(), ACCEPTED).otherwise(INVALID)
    )
    return flagged.withColumn("outcome", outcome).drop("_lost")


def get_first_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the first valid request for each id, with its event columns."""
    valid = validate(requests).where(is_valid()).select("request_id", *EVENT_FIELDS)
    return get_first_per_key(valid, ["id"], ["request_id"])


def replies(outcomes: DataFrame) -> DataFrame:
    """Build the response to each request. Duplicates are rejected but not treated as invalid."""
    outcome = col("outcome")
    message = (
        when(outcome == ACCEPTED, format_string(MESSAGES[ACCEPTED], "id"))
        .when(outcome == DUPLICATE, format_string(MESSAGES[DUPLICATE], "id"))
        .otherwise(MESSAGES[INVALID])
    )
    return outcomes.select(
        "request_id",
        when(outcome != INVALID, col("id")).alias("id"),
        "outcome",
        when(outcome == INVALID, UNPROCESSABLE).otherwise(OK).alias("status_code"),
        when(outcome == ACCEPTED, "accepted").otherwise("rejected").alias("status"),
        message.alias("message"),
        col("reasons").alias("details"),
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Compute the ``COUNTERS`` columns from requests that already have an outcome."""
    outcome = col("outcome")
    return outcomes.agg(
        *counters(
            count("*"), count_if(outcome == ACCEPTED), count_if(outcome == INVALID)
        )
    )


def count_requests(requests: DataFrame) -> DataFrame:
    """Compute the ``COUNTERS`` columns directly from raw requests."""
    ids = validate(requests).select(when(is_valid(), col("id")).alias("id"))
    return ids.agg(*counters(count("*"), count_distinct("id"), count_if(isnull("id"))))


def counters(total: Column, accepted: Column, rejected: Column) -> list[Column]:
    """Alias the counter columns, deriving duplicates as total minus accepted and rejected."""
    return [
        total.alias("total_requests"),
        accepted.alias("accepted_events"),
        rejected.alias("rejected_events"),
        (total - accepted - rejected).alias("duplicate_events"),
    ]


def count_errors_per_agent(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per agent and ``fault``, with their ``share`` of the agent's total."""
    counts = validate(requests).groupBy("agent", "reasons").count()
    with_totals = counts.withColumn(
        "sent", F.sum("count").over(Window.partitionBy("agent"))
    )
    errors = with_totals.withColumn("fault", explode(split("reasons", ",")))
    return errors.groupBy("agent", "fault").agg(
        F.sum("count").alias("requests"),
        (F.sum("count") / F.max("sent")).alias("share"),
    )


def filter_records_with_uuid(records: DataFrame) -> DataFrame:
    """Keep topic records whose payload has a UUID, adding its canonical form as ``id``."""
    return with_uuid(records).where(col("id").isNotNull())


def with_uuid(records: DataFrame) -> DataFrame:
    """Add ``id``, the canonical UUID in each record's payload, or null."""
    text = decode_utf8(col("payload"))
    return with_column_evaluated_once(
        with_parsed_json(records, text, ("id",)), "id", _extract_uuid(text)
    ).drop("posted")


def _extract_string(text: Column, name: str) -> Column:
    value = col("posted")[name]
    return when(is_json_string(text, name, value), value)


def _extract_uuid(text: Column) -> Column:
    value = col("posted.id")
    return when(is_json_string(text, "id", value), canonical_uuid(value))
