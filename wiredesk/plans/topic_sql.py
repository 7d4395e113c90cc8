"""DuckDB SQL reference queries for the topic plans."""

from wiredesk.plans.common_sql import LINES, RECORDS, SILVER

PAYLOAD_DECODE = f"""
WITH {RECORDS}
SELECT partition_id, record_offset,
    CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN id IS NULL OR headline IS NULL OR source IS NULL OR timestamp IS NULL THEN 'incomplete'
        ELSE 'complete' END AS status,
    id, headline, source, timestamp
FROM records"""

TOPIC_ARRIVAL_ORDER = f"""
WITH {RECORDS}
SELECT row_number() OVER (ORDER BY broker_time, partition_id, record_offset) AS arrival_seq,
    broker_time AS ingested_at, id, headline, source, timestamp
FROM records"""

TOPIC_STRICT_READ = f"""
WITH {RECORDS},
walked AS (
    SELECT *, bool_and(readable) OVER (PARTITION BY partition_id ORDER BY record_offset) AS is_read
    FROM records)
SELECT partition_id, count(*) FILTER (is_read) AS records_read,
    min(record_offset) FILTER (NOT is_read) AS halted_offset,
    count(*) FILTER (NOT is_read) AS records_left
FROM walked GROUP BY ALL"""

PUBLISH_PAYLOADS = f"""
WITH {SILVER}
SELECT id, headline, source, strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_text,
    json_object('id', id, 'headline', headline, 'source', source, 'timestamp', timestamp_text)
        ::VARCHAR AS payload
FROM silver"""

TOPIC_ARCHIVE = rf"""
WITH {RECORDS}
SELECT id, partition_id, record_offset, regexp_replace(text, '[\r\n]', ' ', 'g') AS line
FROM records WHERE readable
QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_time, partition_id, record_offset) = 1"""

BRONZE_INGEST = f"WITH {RECORDS} SELECT id, headline, source, timestamp FROM records"

BRONZE_SCHEMA_EVOLUTION = f"""
WITH {RECORDS}
SELECT partition_id, record_offset, id, headline, source, timestamp,
    wide->>'$.lang' AS lang, wide->>'$.origin.id' AS origin_id,
    CASE WHEN json_type(wide, '$.origin.hops') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(wide->>'$.origin.hops' AS BIGINT) END AS origin_hops
FROM (SELECT *, if(broker_time >= '2025-03-21', doc, NULL) AS wide FROM records)"""

STREAM_START_FROM_LATEST = f"""
WITH {RECORDS},
marked AS (
    SELECT partition_id, if(broker_time >= '2025-03-18', record_offset, NULL) AS taken FROM records)
SELECT partition_id, count(*) - count(taken) AS skipped, count(taken) AS landed,
    min(taken) AS first_offset, max(taken) AS last_offset
FROM marked GROUP BY ALL"""

STREAM_ARCHIVE_FILES = f"""
WITH {LINES} SELECT file_name, id, headline, source, timestamp FROM lines WHERE doc IS NOT NULL"""
