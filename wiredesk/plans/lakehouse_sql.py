"""DuckDB SQL equivalents of the lakehouse plans."""

from wiredesk.plans.common_sql import (
    BRONZE,
    IS_EARLIEST_PER_ID,
    IS_VALID,
    RECORDS,
    SILVER,
    decoded,
)

_COLUMNS = "id, headline, source, timestamp, event_date"

SILVER_TRANSFORM = (
    f"WITH {BRONZE} SELECT {_COLUMNS} FROM valid QUALIFY {IS_EARLIEST_PER_ID}"
)

SILVER_QUARANTINE = f"""
WITH {BRONZE}
SELECT arrival_seq, id, headline, source, timestamp,
    concat_ws(',', if(headline <> '', NULL, 'headline'), if(source IS NULL, 'source', NULL),
        if(timestamp IS NULL, 'timestamp', NULL)) AS reasons
FROM bronze WHERE NOT {IS_VALID}"""

TOPIC_TO_SILVER = f"""
WITH {RECORDS},
sorted AS (
    SELECT timestamp::DATE AS event_date, {IS_VALID} AS fit,
        row_number() OVER (PARTITION BY id, {IS_VALID} ORDER BY timestamp, source, headline) AS nth
    FROM records)
SELECT event_date, count(*) AS bronze_rows, count(*) FILTER (NOT fit) AS quarantined_rows,
    count(*) FILTER (fit AND nth > 1) AS duplicate_rows,
    count(*) FILTER (fit AND nth = 1) AS silver_rows
FROM sorted GROUP BY ALL"""

STREAM_SILVER_TRANSFORM = f"""
WITH {BRONZE}
SELECT id, arrival_seq, headline, source, timestamp, event_date FROM valid
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY id)"""

SILVER_INCREMENTAL_MERGE = f"""
WITH {BRONZE}, {SILVER}
SELECT {_COLUMNS}, false AS inserted FROM silver
UNION ALL
SELECT {_COLUMNS}, true FROM valid v ANTI JOIN silver s ON v.id IS NOT DISTINCT FROM s.id
QUALIFY {IS_EARLIEST_PER_ID}"""

SILVER_UPSERT_CORRECTIONS = f"""
WITH {BRONZE}, {SILVER},
versions AS (
    SELECT {_COLUMNS}, false AS offered FROM silver UNION ALL SELECT {_COLUMNS}, true FROM valid)
SELECT {_COLUMNS},
    CASE WHEN NOT offered THEN 'kept'
        WHEN bool_and(offered) OVER (PARTITION BY id) THEN 'inserted' ELSE 'updated' END AS action
FROM versions WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY timestamp DESC, offered, source, headline) = 1"""

SILVER_REPAIR = f"""
WITH {SILVER},
marked AS (
    SELECT event_date, {IS_EARLIEST_PER_ID} AS survives,
        row_number() OVER (PARTITION BY {_COLUMNS}) > 1 AS is_copy
    FROM silver)
SELECT event_date, count(*) AS rows_before, count(*) FILTER (is_copy) AS exact_copies,
    count(*) FILTER (NOT is_copy) - count(*) FILTER (survives) AS other_versions,
    count(*) FILTER (survives) AS rows_after
FROM marked GROUP BY ALL"""

SILVER_BACKFILL = f"""
WITH {BRONZE}, {SILVER},
kept AS (SELECT * FROM silver WHERE event_date NOT IN ('2025-03-04', '2025-03-05'))
SELECT {_COLUMNS} FROM kept
UNION ALL
SELECT {_COLUMNS} FROM valid v ANTI JOIN kept k ON v.id IS NOT DISTINCT FROM k.id
WHERE event_date IN ('2025-03-04', '2025-03-05') QUALIFY {IS_EARLIEST_PER_ID}"""

SILVER_RANGE_EXPORT = f"""
WITH {SILVER}
SELECT {_COLUMNS} FROM silver WHERE event_date BETWEEN '2025-02-25' AND '2025-03-03'"""

BRONZE_COMPACTION = (
    f"WITH {BRONZE} SELECT *, ingested_at::DATE AS ingest_date FROM bronze"
)

BRONZE_RETENTION = f"""
WITH {BRONZE}
SELECT *, ingested_at < '2025-03-06' AS held FROM bronze b
WHERE NOT held
    OR ({IS_VALID} AND NOT EXISTS (FROM silver_history s WHERE s.id IS NOT DISTINCT FROM b.id))"""

SOURCE_TAKEDOWN = rf"""
WITH {BRONZE},
stored AS (
    SELECT 'bronze' AS store, ingested_at::DATE::VARCHAR AS unit, source FROM bronze
    UNION ALL SELECT 'silver', event_date::VARCHAR, source FROM silver_history
    UNION ALL SELECT 'archive', file_name, source
    FROM ({decoded("SELECT file_name, line AS text FROM archive_lines")}))
SELECT store, unit,
    count(*) FILTER (regexp_full_match(lower(source), '[\s\pZ]*zezezonth börsenblick[\s\pZ]*'))
        AS removed,
    count(*) - removed AS remaining
FROM stored GROUP BY store, unit"""

EVENT_VERSION_HISTORY = f"""
WITH {BRONZE},
starts AS (
    SELECT id, headline, source, timestamp, row_number() OVER w AS nth,
        count(*) OVER (PARTITION BY id) AS total
    FROM valid WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY timestamp, arrival_seq)
    QUALIFY headline IS DISTINCT FROM lag(headline) OVER w)
SELECT id, row_number() OVER w AS version, headline, source, timestamp AS valid_from,
    lead(timestamp) OVER w AS valid_to, coalesce(lead(nth) OVER w, total + 1) - nth AS row_count
FROM starts WINDOW w AS (PARTITION BY id ORDER BY nth)"""
