"""DuckDB SQL equivalents of the gateway plans."""

from wiredesk.plans.common_sql import RECORDS, REQUESTS, scored, uuid

_COUNTERS = """count(*) AS total_requests,
    count(*) FILTER (outcome = 'accepted') AS accepted_events,
    count(*) FILTER (outcome = 'invalid') AS rejected_events,
    count(*) FILTER (outcome = 'duplicate') AS duplicate_events"""

GATEWAY_INGEST = f"""
WITH {REQUESTS}
SELECT request_id, if(outcome = 'invalid', NULL, uuid) AS id, outcome,
    if(outcome = 'accepted', 'accepted', 'rejected') AS status,
    CASE outcome WHEN 'accepted' THEN 'Event with id ' || uuid || ' accepted and stored.'
        WHEN 'duplicate' THEN 'Duplicate event with id ' || uuid || ' rejected.'
        ELSE 'Validation error' END AS message
FROM requests"""

GATEWAY_FILE_INGEST = f"""
WITH {REQUESTS}
SELECT uuid AS id, headline, source, timestamp FROM requests WHERE outcome = 'accepted'"""

REQUEST_REJECT_REASONS = f"""
WITH {REQUESTS} SELECT request_id, agent, reasons FROM requests WHERE outcome = 'invalid'"""

AGENT_FAULT_REPORT = f"""
WITH {REQUESTS},
sized AS (SELECT *, count(*) OVER (PARTITION BY agent) AS sent FROM requests)
SELECT agent, fault, count(*) AS requests, count(*) / sent AS share
FROM (SELECT *, unnest(string_split(reasons, ',')) AS fault FROM sized WHERE outcome = 'invalid')
GROUP BY agent, fault, sent"""

INGEST_COUNTERS = f"WITH {REQUESTS} SELECT {_COUNTERS} FROM requests"

INGEST_DROP_KNOWN = f"""
WITH {REQUESTS}
SELECT uuid AS id, request_id, headline, source, timestamp
FROM requests ANTI JOIN (SELECT {uuid("id")} AS uuid FROM silver_history) USING (uuid)
WHERE outcome = 'accepted'"""

LOST_EVENT_REPUBLISH = f"""
WITH {REQUESTS}, {RECORDS}
SELECT uuid AS id, headline, source, timestamp
FROM requests ANTI JOIN records USING (uuid) WHERE outcome = 'accepted'"""

REQUESTS_TO_SENTIMENT = f"""
WITH {REQUESTS}, published AS (SELECT * FROM requests WHERE outcome = 'accepted')
SELECT source, sentiment, count(*) AS count FROM ({scored("published")}) GROUP BY ALL"""

STREAM_GATEWAY_PUBLISH = GATEWAY_FILE_INGEST

STREAM_GATEWAY_COUNTERS = f"""
WITH {REQUESTS}
SELECT agent, date_trunc('hour', received_at) AS hour_start, {_COUNTERS}
FROM requests GROUP BY ALL"""

STREAM_GATEWAY_REPLIES = f"""
SELECT 'reply' AS report, request_id, id, if(outcome = 'invalid', 422, 200) AS status_code, status,
    message, reasons AS details
FROM ({GATEWAY_INGEST}) LEFT JOIN ({REQUEST_REJECT_REASONS}) USING (request_id)
UNION ALL BY NAME
SELECT 'metrics' AS report, * FROM ({INGEST_COUNTERS})"""
