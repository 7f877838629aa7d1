SELECT date, offer AS offer_code, max(offer_name) AS offer_name,
       count(*) AS attempts,
       count(*) FILTER (WHERE event_type = 'transaction_success') AS successes,
       count(*) FILTER (WHERE event_type = 'transaction_failed') AS failures,
       round_even(count(*) FILTER (WHERE event_type = 'transaction_success') * 1.0 / count(*) * 10000, 0) / 10000 AS success_rate,
       round_even(coalesce(sum(price) FILTER (WHERE event_type = 'transaction_success'), 0) * 100, 0) / 100 AS revenue
FROM clean
WHERE date IS NOT NULL AND event_type IN ('transaction_success', 'transaction_failed')
GROUP BY date, offer
