-- Peaks of 10 ratings in 60 seconds, merged into bursts, per user and day of the first peak.
WITH c AS (SELECT user_id, ts, count(*) AS n FROM ratings WHERE ts IS NOT NULL GROUP BY ALL),
p AS (
    SELECT *, sum(n) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) >= 10 AS peak FROM c
), s AS (
    SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM p WHERE peak
), b AS (
    SELECT user_id, ts, sum(CASE WHEN gap IS NULL OR gap >= 60 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts) AS burst FROM s
), spans AS (SELECT user_id, burst, min(ts) AS first, max(ts) + 59 AS last FROM b GROUP BY ALL)
SELECT spans.user_id, DATE '1970-01-01' + CAST(floor(first / 86400) AS INTEGER) AS event_date,
       count(DISTINCT burst) AS n_bursts, CAST(sum(n) AS BIGINT) AS n_rows
FROM spans JOIN c ON c.user_id = spans.user_id AND c.ts BETWEEN first AND last
GROUP BY ALL
