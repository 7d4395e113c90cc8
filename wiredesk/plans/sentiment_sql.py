"""DuckDB SQL reference queries for the sentiment plans."""

from wiredesk.plans.common_sql import (
    BRONZE,
    IS_EARLIEST_PER_ID,
    RECORDS,
    SENTIMENT_COUNTS,
    SILVER,
    scored,
    words,
)

STREAM_SENTIMENT_BY_SOURCE = f"""
WITH {RECORDS}
SELECT source, sentiment, count(*) AS count FROM ({scored("records")}) GROUP BY ALL"""

HEADLINE_SENTIMENT = f"""
SELECT arrival_seq, matched_words, score, sentiment FROM ({scored("bronze_news")})"""

_FAILED = f"coalesce(len({words('lower(headline)')}) > 512, true) AS failed"

PLUGGABLE_SCORER_LABELS = f"""
WITH tried AS (SELECT *, {_FAILED} FROM ({scored("bronze_news")}))
SELECT arrival_seq, if(failed, 'neutral', sentiment) AS sentiment, failed FROM tried"""

STREAM_MODEL_SENTIMENT = f"""
WITH {RECORDS}, tried AS (SELECT *, {_FAILED} FROM ({scored("records")}))
SELECT source, if(failed, 'neutral', sentiment) AS sentiment, count(*) AS count,
    count(*) FILTER (failed) AS failures
FROM tried GROUP BY 1, 2"""

SOURCE_BULLISHNESS = f"""
WITH {SILVER},
counted AS (
    SELECT source, {SENTIMENT_COUNTS}, sum(sign(score))::BIGINT / count(*) AS bullishness
    FROM ({scored("news")}) GROUP BY source)
SELECT *, row_number() OVER (
    ORDER BY bullishness DESC, positive + negative + neutral DESC, source) AS position
FROM counted"""

DAILY_SENTIMENT_REFRESH = f"""
WITH {BRONZE}, {SILVER},
counted AS (
    SELECT event_date, source, headline, false AS is_new FROM news
    UNION ALL
    SELECT event_date, source, headline, true
    FROM valid v ANTI JOIN silver s ON v.id IS NOT DISTINCT FROM s.id QUALIFY {IS_EARLIEST_PER_ID})
SELECT event_date, source, sentiment, count(*) AS count, count(*) FILTER (is_new) AS added
FROM ({scored("counted")}) GROUP BY ALL"""

LEXICON_EVALUATION = f"""
WITH names AS (SELECT unnest(['positive', 'negative', 'neutral']) AS label),
judged AS (
    SELECT headline, sentiment AS given FROM labeled_headlines WHERE sentiment IN (FROM names)),
answers AS ({scored("judged")}),
counted AS (
    SELECT label, (SELECT count(*) FROM answers WHERE given = label) AS actual,
        (SELECT count(*) FROM answers WHERE sentiment = label) AS predicted,
        (SELECT count(*) FROM answers WHERE given = label AND sentiment = label) AS correct
    FROM names)
SELECT *, correct / nullif(predicted, 0) AS precision, correct / nullif(actual, 0) AS recall,
    2 * correct / nullif(actual + predicted, 0) AS f1
FROM counted"""

LEXICON_INDUCTION = f"""
WITH used AS (
    SELECT *, count(*) FILTER (sentiment = 'positive') OVER () AS positives,
        count(*) FILTER (sentiment = 'negative') OVER () AS negatives
    FROM labeled_headlines
    WHERE NOT holdout AND headline IS NOT NULL AND sentiment IN ('positive', 'negative'))
SELECT term, count(*) FILTER (sentiment = 'positive') AS positive_rows,
    count(*) FILTER (sentiment = 'negative') AS negative_rows,
    ln((positive_rows + 1) / (positives + 2)) - ln((negative_rows + 1) / (negatives + 2))
        AS learned_weight,
    weight AS lexicon_weight
FROM (SELECT *, unnest(list_distinct({words("lower(headline)")})) AS term FROM used)
LEFT JOIN sentiment_lexicon USING (term)
GROUP BY term, positives, negatives, weight HAVING count(*) >= 5"""
