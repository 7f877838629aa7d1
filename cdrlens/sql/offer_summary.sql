, offer_days AS (
    SELECT date, offer AS offer_code, max(offer_name) AS offer_name, count(*) AS attempts,
           count(*) FILTER (WHERE event_type = 'transaction_success') AS successes,
           count(*) FILTER (WHERE event_type = 'transaction_failed') AS failures,
           round_even(coalesce(sum(price) FILTER (WHERE event_type = 'transaction_success'), 0) * 100, 0) / 100 AS revenue
    FROM clean
    WHERE date IS NOT NULL AND event_type IN ('transaction_success', 'transaction_failed')
    GROUP BY date, offer
)
SELECT offer_code, max(offer_name) AS offer_name,
       round_even(sum(revenue) * 100, 0) / 100 AS revenue_total,
       sum(attempts) AS attempts_total, sum(successes) AS successes_total, sum(failures) AS failures_total,
       count(DISTINCT date) AS days_present,
       round_even(sum(successes) * 1.0 / sum(attempts) * 10000, 0) / 10000 AS success_rate,
       sum(attempts) >= 1000 AND count(DISTINCT date) >= 10 AS reliable
FROM offer_days
WHERE offer_code <> ''
GROUP BY offer_code
