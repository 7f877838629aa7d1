, grid AS (
    SELECT unnest(generate_series((SELECT min(slot) FROM series), (SELECT max(slot) FROM series), INTERVAL 30 MINUTE)) AS slot
)
SELECT g.slot,
       CAST(hour(g.slot) AS INTEGER) AS hour_of_day,
       CAST(isodow(g.slot) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN isodow(g.slot) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       coalesce(s.events, 0) AS events, coalesce(s.consultations, 0) AS consultations,
       coalesce(s.transactions, 0) AS transactions, coalesce(s.successes, 0) AS successes,
       coalesce(s.failures, 0) AS failures, coalesce(s.failure_rate, 0.0) AS failure_rate,
       coalesce(s.revenue, 0.0) AS revenue,
       row_number() OVER (ORDER BY g.slot) - 1 AS position
FROM grid g LEFT JOIN series s ON s.slot = g.slot
