SELECT subscriber,
       count(*) FILTER (WHERE event_type = 'transaction_success') AS successes,
       count(*) FILTER (WHERE event_type = 'transaction_failed') AS failures,
       min(ts) AS first_attempt, max(ts) AS last_attempt
FROM clean_hashed
WHERE event_type IN ('transaction_success', 'transaction_failed')
GROUP BY subscriber
HAVING count(*) FILTER (WHERE event_type = 'transaction_success') = 0
   AND count(*) FILTER (WHERE event_type = 'transaction_failed') >= 3
