, per_hour AS (
    SELECT error_description AS cause, date_trunc('hour', ts) AS hour, count(*) AS n
    FROM clean WHERE event_type = 'transaction_failed' AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT cause, sum(n) AS volume, arg_min(hour, (-n, hour)) AS peak_hour,
       round_even(100.0 * max(n) / sum(n) * 10, 0) / 10 AS peak_share_pct
FROM per_hour
GROUP BY cause
