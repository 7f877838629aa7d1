, blocked AS (
    SELECT subscriber,
           count(*) FILTER (WHERE event_type = 'transaction_failed') AS failures,
           max(ts) AS last_attempt
    FROM clean
    WHERE event_type IN ('transaction_success', 'transaction_failed')
    GROUP BY subscriber
    HAVING count(*) FILTER (WHERE event_type = 'transaction_success') = 0
       AND count(*) FILTER (WHERE event_type = 'transaction_failed') >= 3
)
SELECT CAST(last_attempt AS DATE) AS date, count(*) AS blocked_subscribers,
       round_even(avg(failures) * 10, 0) / 10 AS mean_failures, max(failures) AS max_failures
FROM blocked
WHERE last_attempt IS NOT NULL
GROUP BY 1
