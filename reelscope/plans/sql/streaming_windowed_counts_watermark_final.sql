-- A row counts unless earlier arrival years closed its hour; hours that all years together close are final.
WITH r AS (
    SELECT movie_id, year(received_at) AS arrived, ts, CAST(floor(ts / 3600) AS BIGINT) * 3600 AS start FROM ratings
), years AS (SELECT arrived, max(ts) AS newest FROM r GROUP BY arrived),
marks AS (
    SELECT arrived, max(newest) OVER (ORDER BY arrived ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 86400 AS mark FROM years
)
SELECT TIMESTAMP '1970-01-01' + to_seconds(start) AS window_start, movie_id, count(*) AS n_rows
FROM r JOIN marks USING (arrived)
WHERE ts IS NOT NULL AND (mark IS NULL OR start + 3600 > mark) AND start + 3600 <= (SELECT max(newest) - 86400 FROM years)
GROUP BY ALL
