"""DuckDB SQL fragments shared by the reference queries. Timestamps are timezone-naive UTC."""

_HYPHENATED_UUID_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_UUID_PATTERN = f"[0-9a-f]{{32}}|(urn:uuid:)?{_HYPHENATED_UUID_PATTERN}|[{{]{_HYPHENATED_UUID_PATTERN}[}}]"
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def uuid(text: str) -> str:
    """Return SQL that parses the text into a canonical UUID, or null if it is invalid."""
    hex_digits = f"regexp_replace(lower({text}), 'urn:uuid:|[{{}}-]', '', 'g')"
    return f"""CASE WHEN regexp_full_match(lower({text}), '{_UUID_PATTERN}')
               THEN TRY_CAST({hex_digits} AS UUID)::VARCHAR END"""


def has_text(text: str) -> str:
    """Return SQL that checks whether the text contains a non-whitespace character."""
    return f"regexp_matches({text}, '[^{_WHITESPACE_CHARS}]')"


def normalise_text(text: str) -> str:
    """Return SQL that lowercases and trims the text and collapses whitespace."""
    return (
        f"trim(regexp_replace(lower({text}), '[{_WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"
    )


def words(text: str) -> str:
    """Return SQL that tokenises the text into a list of words."""
    return rf"regexp_extract_all({text}, '[\pL\p{{Nd}}]+')"


def decoded(query: str) -> str:
    """Return SQL that parses the ``text`` column, adding a JSON object ``doc`` and event fields."""
    return f"""
    SELECT *, doc->>'$.id' AS id, doc->>'$.headline' AS headline, doc->>'$.source' AS source,
        CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try(make_timestamp((doc->>'$.timestamp')::BIGINT * 1000000))
            WHEN regexp_full_match(doc->>'$.timestamp', '{_LOCAL_TIME_PATTERN}')
                THEN TRY_CAST(doc->>'$.timestamp' AS TIMESTAMP)
            WHEN regexp_full_match(doc->>'$.timestamp', '{_LOCAL_TIME_PATTERN}(Z|[+-][0-9:]+)')
                THEN {to_utc("TRY_CAST(doc->>'$.timestamp' AS TIMESTAMPTZ)")}
        END AS timestamp
    FROM (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc FROM ({query}))"""


def scored(relation: str) -> str:
    """Return SQL that adds ``matched_words``, ``score`` and ``sentiment`` for each headline."""
    return f"""
    SELECT r.*, coalesce(s.matched, 0) AS matched_words, coalesce(s.total, 0)::BIGINT AS score,
        CASE WHEN s.total > 0 THEN 'positive' WHEN s.total < 0 THEN 'negative' ELSE 'neutral'
        END AS sentiment
    FROM {relation} r LEFT JOIN (
        SELECT headline, count(*) AS matched, sum(weight) AS total
        FROM (SELECT headline, unnest({words("lower(headline)")}) AS term
              FROM (SELECT DISTINCT headline FROM {relation}))
        JOIN sentiment_lexicon USING (term) GROUP BY headline) s USING (headline)"""


def mentions(relation: str) -> str:
    """Return SQL that yields one row per input row and listed company in its headline."""
    return f"""
    SELECT * FROM (SELECT *, unnest(list_distinct({words("headline")})) AS symbol FROM {relation})
    JOIN ticker_symbols USING (symbol)"""


IS_VALID = (
    "coalesce(headline <> '' AND source IS NOT NULL AND timestamp IS NOT NULL, false)"
)
IS_EARLIEST_PER_ID = (
    "row_number() OVER (PARTITION BY id ORDER BY timestamp, source, headline) = 1"
)
KEYWORD = "unnest(string_split(lower(headline), ' ')) AS keyword"
SENTIMENT_COUNTS = """count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = 'neutral') AS neutral"""

BRONZE = f"""bronze AS (
    SELECT * REPLACE ({to_utc("ingested_at")} AS ingested_at, {to_utc("timestamp")} AS timestamp)
    FROM bronze_news),
valid AS (SELECT *, timestamp::DATE AS event_date FROM bronze WHERE {IS_VALID})"""

SILVER = f"""silver AS (SELECT * REPLACE ({to_utc("timestamp")} AS timestamp) FROM silver_history),
news AS (SELECT DISTINCT * FROM silver)"""

_PAYLOADS = f"""SELECT partition_id, record_offset, {to_utc("broker_time")} AS broker_time, payload,
    try(decode(payload)) AS text FROM topic_records"""
_PARSED_UUID = (
    f"CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN {uuid('id')} END AS uuid"
)

RECORDS = f"""records AS (
    SELECT *, coalesce(json_exists(doc, '$.id'), false) AS readable, {_PARSED_UUID}
    FROM ({decoded(_PAYLOADS)}))"""

_LINES = "SELECT file_name, line AS text FROM archive_lines WHERE trim(line, ' ') <> ''"
LINES = f"lines AS ({decoded(_LINES)})"

_BODIES = f"""SELECT request_id, agent, {to_utc("received_at")} AS received_at, body AS text
    FROM ingest_requests"""
_FIELD_RULES = {
    "id": "uuid IS NOT NULL",
    "headline": f"json_type(doc, '$.headline') = 'VARCHAR' AND {has_text('headline')}",
    "source": "json_type(doc, '$.source') = 'VARCHAR'",
    "timestamp": "timestamp IS NOT NULL",
}
_FIELD_ERRORS = ", ".join(
    f"""CASE WHEN NOT json_exists(doc, '$.{name}') THEN '{name}:missing'
        WHEN ({rule}) IS NOT TRUE THEN '{name}:invalid' END"""
    for name, rule in _FIELD_RULES.items()
)

REQUESTS = f"""checked AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'body' ELSE concat_ws(',', {_FIELD_ERRORS}) END AS reasons
    FROM (SELECT *, {_PARSED_UUID} FROM ({decoded(_BODIES)}))),
requests AS (
    SELECT *, CASE WHEN reasons <> '' THEN 'invalid'
        WHEN request_id = min(request_id) OVER (PARTITION BY uuid, reasons) THEN 'accepted'
        ELSE 'duplicate' END AS outcome
    FROM checked)"""
