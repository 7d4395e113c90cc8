"""DuckDB SQL equivalents of the streaming count plans."""

from wiredesk.plans.common_sql import BRONZE, KEYWORD, RECORDS, scored

_IS_FIRST_DELIVERY = "ingested_at < '2025-03-10 14:30:00'"
_WATERMARK = "date_trunc('millisecond', max(timestamp)) - INTERVAL 10 MINUTE"

STREAM_SOURCE_AND_WINDOW_COUNTS = f"""
WITH {RECORDS}
SELECT 'windows' AS report, date_trunc('hour', timestamp) AS window_start, source, count(*) AS count
FROM records WHERE window_start + INTERVAL 1 HOUR <= (SELECT {_WATERMARK} FROM records)
GROUP BY ALL
UNION ALL
SELECT 'sources', NULL, source, count(*) FROM records GROUP BY source"""

STREAM_COUNTS_FROM_LATEST = f"""
WITH {RECORDS},
seen AS (
    SELECT *, broker_time < '2025-03-20' AS early, date_trunc('hour', timestamp) AS hour_start,
        hour_start + INTERVAL 1 HOUR AS hour_end
    FROM records WHERE broker_time >= '2025-03-18')
SELECT 'windows' AS report, hour_start AS window_start, source, NULL::VARCHAR AS sentiment,
    count(*) AS count
FROM seen
WHERE hour_end <= (SELECT {_WATERMARK} FROM seen)
    AND (early OR (hour_end <= (SELECT {_WATERMARK} FROM seen WHERE early)) IS NOT TRUE)
GROUP BY hour_start, source
UNION ALL
SELECT 'sources', NULL, source, NULL, count(*) FROM seen GROUP BY source
UNION ALL
SELECT 'sentiment', NULL, source, sentiment, count(*) FROM ({scored("seen")})
GROUP BY source, sentiment"""

STREAM_SLIDING_COUNTS = f"""
WITH {BRONZE}
SELECT time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, source, count(*) AS count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM bronze WHERE timestamp IS NOT NULL)
GROUP BY ALL"""

STREAM_TOP_KEYWORDS = f"""
WITH {RECORDS}
SELECT keyword, count(*) AS count,
    (row_number() OVER (ORDER BY count(*) DESC, keyword))::INT AS position
FROM (SELECT {KEYWORD} FROM records) GROUP BY keyword QUALIFY position <= 10"""

STREAM_UPDATE_CHANGELOG = f"""
WITH {BRONZE}
SELECT CASE WHEN {_IS_FIRST_DELIVERY} THEN 1 WHEN ingested_at < '2025-03-10 15:00:00' THEN 2 ELSE 3
    END AS delivery,
    source, (sum(count(*)) OVER (PARTITION BY source ORDER BY delivery))::BIGINT AS count
FROM bronze GROUP BY delivery, source"""

STREAM_LATE_WINDOW_COUNTS = f"""
WITH {BRONZE}
SELECT date_trunc('hour', timestamp) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    source, count(*) AS count
FROM bronze
WHERE window_end <= (SELECT {_WATERMARK} FROM bronze)
    AND ({_IS_FIRST_DELIVERY} OR (window_end <= (SELECT {_WATERMARK} FROM bronze WHERE {_IS_FIRST_DELIVERY})) IS NOT TRUE)
GROUP BY ALL"""

STREAM_DEDUP_BOUNDED = f"""
WITH {BRONZE},
usable AS (
    SELECT if({_IS_FIRST_DELIVERY}, 1, 2) AS delivery, id, arrival_seq, headline, source, timestamp
    FROM bronze WHERE id IS NOT NULL AND timestamp IS NOT NULL),
mark AS (SELECT {_WATERMARK} FROM usable WHERE delivery = 1),
emitted AS (
    SELECT * FROM usable WHERE delivery = 1
    QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY id))
SELECT * FROM emitted
UNION ALL
SELECT * FROM usable
WHERE delivery = 2 AND (timestamp <= (FROM mark)) IS NOT TRUE
    AND id NOT IN (SELECT id FROM emitted WHERE timestamp + INTERVAL 10 MINUTE > (FROM mark))
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY id)"""
