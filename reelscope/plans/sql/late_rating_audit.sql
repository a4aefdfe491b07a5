-- Per UTC arrival day: rows, untimed rows, rows more than a day late, largest whole-second delay.
WITH d AS (
    SELECT CAST(received_at AS DATE) AS arrival_date, ts,
           epoch_us(received_at) - ts * 1000000 AS delay_us
    FROM ratings
)
SELECT arrival_date, count(*) AS n_rows, count(*) FILTER (WHERE ts IS NULL) AS n_untimed,
       count(*) FILTER (WHERE delay_us > 86400000000) AS n_late,
       CAST(max(floor(delay_us / 1000000)) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
