"""Schemas of the feed's records, as DDL strings."""

EVENT_FIELDS = ("id", "headline", "source", "timestamp")

EVENT = "id string, headline string, source string, timestamp timestamp"
REQUEST = "request_id bigint, received_at timestamp, agent string, body string"
TOPIC_POSITION = "partition_id bigint, record_offset bigint"
TOPIC_RECORD = f"{TOPIC_POSITION}, topic string, broker_time timestamp, record_key binary, payload binary"
ARCHIVE_LINE = "file_name string, line_no bigint, line string"
BRONZE = f"arrival_seq bigint, ingested_at timestamp, {EVENT}"
SILVER = f"{EVENT}, event_date date"
LABELED_HEADLINE = "label_id bigint, headline string, sentiment string, holdout boolean"
LEXICON = "term string, weight int"
LISTING = "symbol string, company string, sector string"

POSITIVE, NEGATIVE, NEUTRAL = SENTIMENTS = ("positive", "negative", "neutral")
