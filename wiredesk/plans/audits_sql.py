"""DuckDB reference queries for the audit plans."""

from wiredesk.plans.common_sql import (
    BRONZE,
    IS_VALID,
    LINES,
    RECORDS,
    REQUESTS,
    has_text,
    uuid,
)

VALIDITY_RULE_COMPARISON = f"""
WITH tested AS (
    SELECT source, {IS_VALID} AS fit, {uuid("id")} IS NULL AS bad_id, NOT {has_text("headline")} AS blank
    FROM bronze_news)
SELECT source, count(*) FILTER (fit AND NOT bad_id AND NOT blank) AS pass_both,
    count(*) FILTER (NOT fit) AS fail_both,
    count(*) FILTER (fit AND bad_id AND NOT blank) AS bad_id_only,
    count(*) FILTER (fit AND NOT bad_id AND blank) AS blank_only,
    count(*) FILTER (fit AND bad_id AND blank) AS bad_id_and_blank
FROM tested GROUP BY source"""

SOURCE_QUALITY_DAILY = f"""
WITH {BRONZE},
marked AS (SELECT *, min(arrival_seq) OVER (PARTITION BY id) AS first_seq FROM bronze)
SELECT source, ingested_at::DATE AS ingest_date, count(*) AS total,
    count(*) FILTER (id IS NULL) AS null_ids,
    count(*) FILTER (coalesce(headline, '') = '') AS no_headlines,
    count(*) FILTER (timestamp IS NULL) AS null_timestamps,
    count(*) FILTER (ingested_at > timestamp + INTERVAL 10 MINUTE) AS late,
    count(id) FILTER (arrival_seq > first_seq) AS repeats,
    avg({IS_VALID}::INT) AS valid_share
FROM marked GROUP BY ALL"""

QUARANTINE_RESOLUTION = f"""
WITH {BRONZE},
paired AS (
    SELECT q.arrival_seq, q.id, count(v.id) AS copies,
        min(v.arrival_seq) FILTER (v.arrival_seq > q.arrival_seq) AS resolved_by
    FROM (SELECT * FROM bronze WHERE NOT {IS_VALID}) q LEFT JOIN valid v ON v.id = q.id GROUP BY ALL)
SELECT arrival_seq, id,
    CASE WHEN id IS NULL THEN 'no_id' WHEN resolved_by IS NOT NULL THEN 'resent'
        WHEN copies > 0 THEN 'already_valid' ELSE 'open' END AS status, resolved_by
FROM paired"""

GATEWAY_DELIVERY_AUDIT = f"""
WITH {REQUESTS}, {RECORDS}
SELECT uuid AS id, request_id, coalesce(copies, 0) AS topic_count,
    CASE WHEN request_id IS NULL THEN 'bypassed' WHEN copies IS NULL THEN 'lost'
        WHEN copies > 1 THEN 'repeated' END AS status
FROM (SELECT uuid, request_id FROM requests WHERE outcome = 'accepted')
FULL JOIN (SELECT uuid, count(*) AS copies FROM records WHERE uuid IS NOT NULL GROUP BY uuid)
    USING (uuid)
WHERE status IS NOT NULL"""

DELIVERY_LATENCY_HOURLY = f"""
WITH {REQUESTS}, {RECORDS},
timed AS (
    SELECT received_at, bool_or(broker_time < received_at) AS earlier,
        min(epoch_us(broker_time) - epoch_us(received_at)) FILTER (broker_time >= received_at) / 1e6
            AS seconds
    FROM requests LEFT JOIN records USING (uuid)
    WHERE outcome = 'accepted' GROUP BY request_id, received_at)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS accepted,
    count(seconds) AS delivered, count(*) FILTER (earlier) AS seen_earlier,
    avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM timed GROUP BY ALL"""

STREAM_DELIVERY_MATCH = f"""
WITH {REQUESTS}, {RECORDS}
SELECT request_id, q.uuid AS id, min(broker_time) AS delivered_at,
    min(broker_time) IS NULL AS overdue
FROM requests q LEFT JOIN records r
    ON r.uuid = q.uuid AND broker_time BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
WHERE outcome <> 'invalid' GROUP BY request_id, q.uuid"""

TOPIC_ARCHIVE_RECONCILIATION = f"""
WITH {RECORDS}, {LINES},
altered AS (
    SELECT id, headline, source, timestamp FROM lines
    EXCEPT SELECT id, headline, source, timestamp FROM records)
SELECT id, coalesce(t.n, 0) AS topic_count, coalesce(a.n, 0) AS archive_count,
    CASE WHEN a.n IS NULL THEN 'missing' WHEN t.n IS NULL THEN 'foreign'
        WHEN x.n IS NOT NULL THEN 'altered' WHEN a.n > 1 THEN 'doubled' END AS status
FROM (SELECT id, count(*) AS n FROM records GROUP BY id) t
FULL JOIN (SELECT id, count(*) AS n FROM lines GROUP BY id) a USING (id)
LEFT JOIN (SELECT id, count(*) AS n FROM altered GROUP BY id) x USING (id)
WHERE id IS NOT NULL AND status IS NOT NULL"""

ARCHIVE_REPLAY_OFFSETS = f"""
WITH {RECORDS}, {LINES}
SELECT partition_id, count(DISTINCT id) AS missing_ids, min(record_offset) AS replay_from,
    min(broker_time) AS oldest_missing
FROM records ANTI JOIN lines USING (id) WHERE id IS NOT NULL GROUP BY ALL"""

TOPIC_PARTITION_LOAD = f"""
WITH {RECORDS}
SELECT date_trunc('hour', broker_time) AS hour_start, partition_id, count(*) AS records,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM records GROUP BY hour_start, partition_id"""

TOPIC_OFFSET_GAPS = f"""
WITH {RECORDS}
SELECT partition_id, lag(record_offset) OVER w + 1 AS first_missing,
    record_offset - 1 AS last_missing, record_offset - first_missing AS missing_count,
    lag(broker_time) OVER w AS time_before, broker_time AS time_after
FROM records WINDOW w AS (PARTITION BY partition_id ORDER BY record_offset)
QUALIFY missing_count > 0"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH {RECORDS},
fields AS (
    SELECT broker_time, field, json_type(doc, '$."' || field || '"') AS kind
    FROM (SELECT broker_time, doc, unnest(json_keys(doc)) AS field FROM records))
SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS records, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    field IN ('id', 'headline', 'source', 'timestamp') AS in_schema
FROM fields GROUP BY ALL"""

WATERMARK_LOSS_AUDIT = """
WITH timed AS (
    SELECT source, max(epoch_us(timestamp)) OVER (ORDER BY arrival_seq) - epoch_us(timestamp) AS us
    FROM bronze_news WHERE timestamp IS NOT NULL)
SELECT source, count(*) AS total, count(*) FILTER (us > 60000000) AS over_1_min,
    count(*) FILTER (us > 600000000) AS over_10_min,
    count(*) FILTER (us > 3600000000) AS over_60_min, max(us) AS max_lateness_us
FROM timed GROUP BY source"""

DEDUP_HORIZON_AUDIT = f"""
WITH {BRONZE},
arrivals AS (
    SELECT ingested_at, first(ingested_at) OVER w AS since, row_number() OVER w > 1 AS is_repeat
    FROM bronze WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY arrival_seq)),
holdings AS (
    SELECT *, since + to_minutes(h) AS until
    FROM (SELECT *, unnest([1, 10, 60, 1440]) AS h FROM arrivals)),
held AS (
    SELECT h, sum(step) OVER (PARTITION BY h ORDER BY instant) AS ids
    FROM (SELECT h, unnest([since, until]) AS instant, unnest([1, -1]) AS step
          FROM holdings WHERE NOT is_repeat))
SELECT m AS horizon_minutes,
    (SELECT count(*) FROM holdings WHERE h = m AND is_repeat AND ingested_at < until) AS caught,
    (SELECT count(*) FROM holdings WHERE h = m AND is_repeat AND ingested_at >= until) AS missed,
    coalesce((SELECT max(ids) FROM held WHERE h = m), 0)::BIGINT AS peak_ids
FROM (SELECT unnest([1, 10, 60, 1440]) AS m)"""

SOURCE_SILENCES = f"""
WITH {BRONZE},
moments AS (
    SELECT DISTINCT source, timestamp
    FROM bronze WHERE source IS NOT NULL AND timestamp IS NOT NULL),
pauses AS (
    SELECT source, timestamp AS silent_from,
        lead(timestamp) OVER (PARTITION BY source ORDER BY timestamp) AS resumed,
        coalesce(resumed, max(timestamp) OVER ()) AS silent_until
    FROM moments)
SELECT source, silent_from, silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS seconds,
    resumed IS NULL AS ongoing
FROM pauses WHERE silent_until > silent_from + INTERVAL 1 HOUR"""
