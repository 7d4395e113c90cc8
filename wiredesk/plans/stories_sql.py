"""DuckDB SQL reference queries for the story plans."""

from wiredesk.plans.common_sql import BRONZE, normalise_text

SOURCE_FIRST_REPORTS = f"""
WITH reports AS (
    SELECT {normalise_text("headline")} AS story, event_date, source, min(epoch_us(timestamp)) AS us
    FROM silver_history WHERE story <> '' GROUP BY ALL),
shared AS (
    SELECT story, event_date, min(us) AS earliest FROM reports GROUP BY ALL HAVING count(*) > 1)
SELECT source, count(*) AS stories, count(*) FILTER (us = earliest) AS firsts,
    avg(nullif(us - earliest, 0)) / 1e6 AS mean_delay_seconds
FROM reports JOIN shared USING (story, event_date) GROUP BY source"""

STORY_CLUSTERS = f"""
WITH RECURSIVE {BRONZE},
copies AS (
    SELECT DISTINCT id, {normalise_text("headline")} AS story, epoch_us(timestamp) AS us
    FROM valid WHERE id IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.id AS here, b.id AS there
    FROM copies a JOIN copies b ON a.story = b.story AND abs(a.us - b.us) <= 600000000
    WHERE a.story <> '' AND a.id <> b.id),
reached(id, origin) AS (
    SELECT id, id FROM copies
    UNION
    SELECT there, origin FROM reached JOIN links ON here = id WHERE origin < there)
SELECT id, story_id, count(*) OVER (PARTITION BY story_id) AS story_size
FROM (SELECT id, min(origin) AS story_id FROM reached GROUP BY id)"""
