"""Checks that events travel whole from the gateway over the topic to the archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    max_by,
    min_by,
    reverse,
    size,
    struct,
    when,
    zeroifnull,
)

from wiredesk.functions.json_text import field_types, decode_utf8
from wiredesk.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    period_start,
)
from wiredesk.operators.admission import is_valid, filter_records_with_uuid, validate
from wiredesk.operators.decode import with_column_evaluated_once
from wiredesk.operators.dedup import exclude_existing_keys
from wiredesk.operators.skew import lookup_join
from wiredesk.schemas import EVENT_FIELDS
from wiredesk.sources.files import materialise

_OFFSETS_PER_BLOCK = 1 << 16


def audit_delivery(requests: DataFrame, records: DataFrame) -> DataFrame:
    """The UUIDs that were ``lost`` or ``repeated`` on the way, or that ``bypassed`` the gateway."""
    posted = validate(requests).where(is_valid()).select("id", "request_id")
    both = posted.unionByName(
        filter_records_with_uuid(records).select("id"), allowMissingColumns=True
    )
    per_id = both.groupBy("id").agg(
        F.min("request_id").alias("request_id"),
        count_if(isnull("request_id")).alias("topic_count"),
    )
    status = (
        when(isnull("request_id"), "bypassed")
        .when(col("topic_count") == 0, "lost")
        .when(col("topic_count") > 1, "repeated")
    )
    return per_id.withColumn("status", status).where(isnotnull("status"))


def compute_hourly_latency(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Per hour of acceptance: how many events reached the topic, and how long they took.

    An event counts from its first valid request to the earliest record of its UUID from then on.
    A record from before the request wasn't sent by the gateway, and counts as ``seen_earlier``.
    """
    posted = validate(requests).where(is_valid())
    accepted = posted.groupBy("id").agg(
        min_by("received_at", "request_id").alias("sent")
    )
    accepted = materialise(accepted, "accepted")
    carried = materialise(
        filter_records_with_uuid(records).select("id", "broker_time"), "carried"
    )
    both = lookup_join(carried, accepted, "id").unionByName(
        accepted, allowMissingColumns=True
    )
    follows = col("broker_time") >= col("sent")
    per_id = both.groupBy("id", "sent").agg(
        F.min(when(follows, col("broker_time"))).alias("seen"),
        bool_or(~follows).alias("earlier"),
    )
    seconds = micros_between("sent", "seen") / to_micros(SECOND)
    return per_id.groupBy(period_start("sent", HOUR).alias("hour_start")).agg(
        count("*").alias("accepted"),
        count("seen").alias("delivered"),
        count_if("earlier").alias("seen_earlier"),
        avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def reconcile(topic_events: DataFrame, archived_events: DataFrame) -> DataFrame:
    """The ids that are ``missing``, ``foreign``, ``altered`` or ``doubled`` in the archive."""
    both = topic_events.select(*EVENT_FIELDS, lit(True).alias("on_topic")).union(
        archived_events.select(*EVENT_FIELDS, lit(False))
    )
    versions = (
        both.where(isnotnull("id"))
        .groupBy(*EVENT_FIELDS)
        .agg(
            count_if("on_topic").alias("records"),
            count_if(~col("on_topic")).alias("lines"),
        )
    )
    per_id = versions.groupBy("id").agg(
        F.sum("records").alias("topic_count"),
        F.sum("lines").alias("archive_count"),
        bool_or(col("records") == 0).alias("altered"),
    )
    status = (
        when(col("archive_count") == 0, "missing")
        .when(col("topic_count") == 0, "foreign")
        .when(col("altered"), "altered")
        .when(col("archive_count") > 1, "doubled")
    )
    return (
        per_id.withColumn("status", status).where(isnotnull("status")).drop("altered")
    )


def find_replay_offsets(
    topic_events: DataFrame, archived_events: DataFrame
) -> DataFrame:
    """Per partition with ids that the archive lacks: how many, and the offset to rewind to."""
    carried = (
        topic_events.where(isnotnull("id"))
        .groupBy("id", "partition_id")
        .agg(F.min("record_offset").alias("offset"), F.min("broker_time").alias("time"))
    )
    return (
        exclude_existing_keys(carried, archived_events, ["id"])
        .groupBy("partition_id")
        .agg(
            count("*").alias("missing_ids"),
            F.min("offset").alias("replay_from"),
            F.min("time").alias("oldest_missing"),
        )
    )


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Each partition's records and bytes per hour, and its ``share`` of that hour's records."""
    hour = period_start("broker_time", HOUR).alias("hour_start")
    load = records.groupBy(hour, "partition_id").agg(
        count("*").alias("records"),
        zeroifnull(F.sum(length("payload"))).alias("payload_bytes"),
    )
    whole_hour = F.sum("records").over(Window.partitionBy("hour_start"))
    return load.withColumn("share", col("records") / whole_hour)


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """The ranges of offsets that are absent from each partition.

    A partition is far too large for one task, so gaps are sought inside fixed blocks of offsets,
    and then between the ends of the blocks.
    """
    point = struct(
        col("record_offset").alias("offset"), col("broker_time").alias("time")
    )
    block = floor_div(col("record_offset"), _OFFSETS_PER_BLOCK).alias("block")
    singles = records.select(
        "partition_id", block, point.alias("start"), point.alias("end")
    )
    # Plain numbers rather than structs keep this a hash aggregate.
    ends = [
        struct(
            pick("record_offset").alias("offset"),
            by("broker_time", "record_offset").alias("time"),
        ).alias(name)
        for name, pick, by in [("start", F.min, min_by), ("end", F.max, max_by)]
    ]
    blocks = records.groupBy("partition_id", block).agg(*ends)
    return _find_gaps_between_ranges(singles, "block").union(
        _find_gaps_between_ranges(blocks)
    )


def _find_gaps_between_ranges(spans: DataFrame, *keys: str) -> DataFrame:
    in_order = Window.partitionBy("partition_id", *keys).orderBy("start.offset")
    paired = spans.withColumn("before", lag("end").over(in_order))
    low = col("before.offset")
    high = col("start.offset")
    return paired.where(high - low > 1).select(
        "partition_id",
        (low + 1).alias("first_missing"),
        (high - 1).alias("last_missing"),
        (high - low - 1).alias("missing_count"),
        col("before.time").alias("time_before"),
        col("start.time").alias("time_after"),
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Every top-level field and JSON type that producers send, and when they did."""
    described = with_column_evaluated_once(
        records, "sent", field_types(decode_utf8(col("payload")))
    )
    names = col("sent.field")
    last_of_each_name = F.filter(
        "sent",
        lambda entry, at: array_position(reverse(names), entry["field"])
        == size(names) - at,
    )
    has_repeats = size(array_distinct(names)) < size(names)
    fields = described.select(
        "broker_time",
        inline(when(has_repeats, last_of_each_name).otherwise(col("sent"))),
    )
    return fields.groupBy("field", "json_type").agg(
        count("*").alias("records"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
        col("field").isin(*EVENT_FIELDS).alias("in_schema"),
    )
