"""DuckDB SQL equivalents of the company plans."""

from wiredesk.plans.common_sql import BRONZE, SENTIMENT_COUNTS, SILVER, mentions, scored

_MENTIONS = f"""{SILVER},
labelled AS MATERIALIZED (SELECT *, row_number() OVER () AS nth FROM ({scored("news")})),
named AS ({mentions("labelled")})"""

TICKER_DAILY_SENTIMENT = f"""
WITH {_MENTIONS}
SELECT symbol, event_date, company, {SENTIMENT_COUNTS}, count(DISTINCT source) AS sources,
    avg(sign(score)) AS net_sentiment
FROM named GROUP BY ALL"""

SECTOR_SENTIMENT_ROLLUP = f"""
WITH {_MENTIONS}
SELECT CASE grouping(sector, symbol) WHEN 0 THEN 'symbol' WHEN 1 THEN 'sector' ELSE 'market'
    END AS level,
    sector, symbol, count(DISTINCT nth) AS headlines,
    count(DISTINCT nth) FILTER (score > 0) AS positive,
    count(DISTINCT nth) FILTER (score < 0) AS negative
FROM ticker_symbols LEFT JOIN (SELECT symbol, nth, score FROM named) USING (symbol)
GROUP BY ROLLUP (sector, symbol)"""

TICKER_TRAILING_SENTIMENT = f"""
WITH {_MENTIONS}
SELECT DISTINCT symbol, timestamp, count(*) OVER w AS mentions_24h,
    (sum(sign(score)) OVER w)::BIGINT AS net_24h
FROM named WINDOW w AS (
    PARTITION BY symbol ORDER BY epoch_us(timestamp)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

TICKER_NEWS_BURSTS = f"""
WITH {_MENTIONS},
hourly AS (
    SELECT symbol, date_trunc('hour', timestamp) AS hour_start, count(*) AS mentions
    FROM named GROUP BY ALL),
compared AS (
    SELECT h.*, coalesce(sum(p.mentions), 0)::BIGINT AS prior_mentions
    FROM hourly h LEFT JOIN hourly p ON p.symbol = h.symbol
        AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR AND p.hour_start < h.hour_start
    GROUP BY ALL)
SELECT *, mentions / (nullif(prior_mentions, 0) / 24) AS ratio
FROM compared WHERE mentions >= 5 AND mentions * 6 >= prior_mentions"""

TICKER_CO_MENTIONS = f"""
WITH {_MENTIONS},
counted AS (SELECT nth, symbol, count(*) OVER (PARTITION BY symbol) AS own FROM named)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS together,
    count(*) * (SELECT count(DISTINCT nth) FROM named) / (a.own * b.own) AS lift
FROM counted a JOIN counted b ON a.nth = b.nth AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.own, b.own"""

SOURCE_CONSENSUS = f"""
WITH {_MENTIONS},
views AS (SELECT symbol, event_date, source, sum(sign(score)) AS own FROM named GROUP BY ALL),
compared AS (
    SELECT a.source, a.own * sum(b.own) AS accord
    FROM views a JOIN views b
        ON a.symbol = b.symbol AND a.event_date = b.event_date AND a.source <> b.source
    GROUP BY a.symbol, a.event_date, a.source, a.own)
SELECT source, count(*) FILTER (accord > 0) AS agreed, count(*) FILTER (accord < 0) AS opposed,
    opposed / count(*) AS opposed_share
FROM compared WHERE accord <> 0 GROUP BY source"""

STREAM_TICKER_SENTIMENT_WINDOWS = f"""
WITH {BRONZE},
firsts AS (SELECT * FROM valid QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY id)),
labelled AS ({scored("firsts")})
SELECT symbol, date_trunc('hour', timestamp) AS window_start, {SENTIMENT_COUNTS}
FROM ({mentions("labelled")}) GROUP BY ALL"""

STREAM_TICKER_SESSIONS = f"""
WITH {BRONZE},
flagged AS (
    SELECT symbol, timestamp, timestamp > lag(timestamp) OVER (
        PARTITION BY symbol ORDER BY timestamp) + INTERVAL 30 MINUTE AS starts
    FROM ({mentions("bronze")}) WHERE timestamp IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY timestamp) AS episode
    FROM flagged)
SELECT symbol, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS mentions
FROM numbered GROUP BY symbol, episode"""

STREAM_LATEST_BY_TICKER = f"""
WITH {BRONZE}, labelled AS ({scored("valid")})
SELECT symbol, arrival_seq, headline, source, timestamp, sentiment FROM ({mentions("labelled")})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, arrival_seq) = 1"""
