"""DuckDB SQL equivalents of the exact profiling plans."""

from wiredesk.plans.common_sql import (
    BRONZE,
    KEYWORD,
    LINES,
    RECORDS,
    SILVER,
    normalise_text,
    uuid,
)

_REPORTS = f"""
SELECT 'source' AS report, source AS item, count(*) AS count FROM lines GROUP BY source
UNION ALL
SELECT 'hour', hour(timestamp)::VARCHAR AS item, count(*) FROM lines GROUP BY item
UNION ALL
SELECT 'duplicate_ids', NULL, count(*) FROM (SELECT id FROM lines GROUP BY id HAVING count(*) > 1)
UNION ALL
(SELECT 'keyword', keyword, count(*) AS count FROM (SELECT {KEYWORD} FROM lines)
 GROUP BY keyword ORDER BY count DESC, keyword LIMIT 10)"""

ARCHIVE_PROFILE = f"WITH {LINES} {_REPORTS}"

TOPIC_TO_PROFILE = f"""
WITH {RECORDS},
lines AS (
    SELECT * FROM records WHERE readable
    QUALIFY row_number()
        OVER (PARTITION BY id ORDER BY broker_time, partition_id, record_offset) = 1)
SELECT *, row_number() OVER (
    PARTITION BY report
    ORDER BY if(report = 'hour', TRY_CAST(item AS INT), -count) NULLS FIRST, item NULLS FIRST
) AS position
FROM ({_REPORTS})"""

EVENTS_PER_SOURCE = """
SELECT source, count(*) AS count,
    row_number() OVER (ORDER BY count(*) DESC, source NULLS FIRST) AS position
FROM bronze_news GROUP BY source"""

EVENTS_PER_HOUR = f"""
WITH {BRONZE} SELECT hour(timestamp)::INT AS hour, count(*) AS count FROM bronze GROUP BY ALL"""

DUPLICATE_ID_COUNT = """
SELECT count(*) AS duplicate_ids
FROM (SELECT id FROM bronze_news GROUP BY id HAVING count(*) > 1)"""

DUPLICATE_ID_REPORT = """
SELECT id, count(*) AS count, count(DISTINCT (headline, source, timestamp)) AS versions,
    min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq
FROM bronze_news GROUP BY id HAVING count(*) > 1"""

CANONICAL_EVENT_IDS = f"""
WITH ids AS (
    SELECT id, {uuid("id")} AS canonical_id, count(*) AS row_count
    FROM bronze_news WHERE id IS NOT NULL GROUP BY id)
SELECT *, nullif(count(canonical_id) OVER (PARTITION BY canonical_id), 0) AS spellings FROM ids"""

SOURCE_NAME_VARIANTS = f"""
SELECT source, count(*) AS row_count,
    first(source) OVER (same_name ORDER BY count(*) DESC, source) AS usual_spelling,
    count(*) OVER same_name AS spellings
FROM bronze_news WHERE source IS NOT NULL GROUP BY source
WINDOW same_name AS (PARTITION BY {normalise_text("source")}) QUALIFY spellings > 1"""

TOP_KEYWORDS = f"""
SELECT keyword, count(*) AS count,
    (row_number() OVER (ORDER BY count(*) DESC, keyword))::INT AS position
FROM (SELECT {KEYWORD} FROM bronze_news) GROUP BY keyword QUALIFY position <= 10"""

TOP_KEYWORDS_PER_SOURCE = f"""
SELECT source, keyword, count(*) AS count,
    (row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, keyword))::INT AS position
FROM (SELECT source, {KEYWORD} FROM bronze_news) GROUP BY source, keyword QUALIFY position <= 10"""

TRENDING_KEYWORDS = f"""
WITH {SILVER},
daily AS (SELECT *, count(*) AS count FROM (SELECT event_date, {KEYWORD} FROM news) GROUP BY ALL),
compared AS (
    SELECT d.*, coalesce(p.count, 0) AS previous_count,
        (d.count + 1) / (previous_count + 1) AS growth
    FROM daily d LEFT JOIN daily p ON p.keyword = d.keyword AND p.event_date = d.event_date - 1)
SELECT *, (row_number() OVER (
    PARTITION BY event_date ORDER BY growth DESC, count DESC, keyword))::INT AS position
FROM compared WHERE count > previous_count QUALIFY position <= 10"""
