SELECT date,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'consultation') AS consultations,
       count(*) FILTER (WHERE event_type IN ('transaction_success', 'transaction_failed')) AS transactions,
       count(*) FILTER (WHERE event_type = 'transaction_success') AS successes,
       count(*) FILTER (WHERE event_type = 'transaction_failed') AS failures,
       count(*) FILTER (WHERE event_type = 'unknown') AS unknowns,
       round_even(count(*) FILTER (WHERE event_type = 'transaction_success') * 1.0
           / nullif(count(*) FILTER (WHERE event_type IN ('transaction_success', 'transaction_failed')), 0) * 10000, 0) / 10000 AS success_rate,
       round_even(count(*) FILTER (WHERE event_type = 'transaction_failed') * 1.0
           / nullif(count(*) FILTER (WHERE event_type IN ('transaction_success', 'transaction_failed')), 0) * 10000, 0) / 10000 AS failure_rate,
       round_even(coalesce(sum(price) FILTER (WHERE event_type = 'transaction_success'), 0) * 100, 0) / 100 AS revenue,
       count(DISTINCT offer) FILTER (WHERE event_type IN ('transaction_success', 'transaction_failed')) AS distinct_offers
FROM clean
WHERE date IS NOT NULL
GROUP BY date
