SELECT error_description AS cause,
       count(*) AS failures,
       count(*) FILTER (WHERE successes > 0) AS recovered,
       count(*) FILTER (WHERE successes = 0 AND attempts > 0) AS retried,
       count(*) FILTER (WHERE attempts = 0) AS abandoned,
       round_even(100.0 * count(*) FILTER (WHERE successes > 0) / count(*) * 10, 0) / 10 AS recovered_pct,
       round_even(coalesce(sum(price) FILTER (WHERE attempts = 0), 0) * 100, 0) / 100 AS abandoned_revenue
FROM (
    SELECT *, count(*) OVER soon AS attempts,
           count(*) FILTER (WHERE event_type = 'transaction_success') OVER soon AS successes
    FROM clean
    WHERE ts IS NOT NULL AND subscriber <> '' AND event_type IN ('transaction_success', 'transaction_failed')
    WINDOW soon AS (PARTITION BY subscriber, offer ORDER BY ts
                    RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 30 MINUTE FOLLOWING)
)
WHERE event_type = 'transaction_failed'
GROUP BY error_description
