SELECT service_class, slot,
       CAST(hour(slot) AS INTEGER) AS hour_of_day,
       CAST(isodow(slot) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN isodow(slot) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'consultation') AS consultations,
       count(*) FILTER (WHERE event_type IN ('transaction_success', 'transaction_failed')) AS transactions,
       count(*) FILTER (WHERE event_type = 'transaction_success') AS successes,
       count(*) FILTER (WHERE event_type = 'transaction_failed') AS failures,
       coalesce(round_even(count(*) FILTER (WHERE event_type = 'transaction_failed') * 1.0
            / nullif(count(*) FILTER (WHERE event_type IN ('transaction_success', 'transaction_failed')), 0) * 10000, 0) / 10000, 0.0) AS failure_rate,
       round_even(coalesce(sum(price) FILTER (WHERE event_type = 'transaction_success'), 0) * 100, 0) / 100 AS revenue,
       row_number() OVER (PARTITION BY service_class ORDER BY slot) - 1 AS position
FROM clean WHERE ts IS NOT NULL
GROUP BY service_class, slot
