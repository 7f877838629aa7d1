, blocked AS (
    SELECT subscriber, count(*) FILTER (WHERE event_type = 'transaction_failed') AS failures
    FROM clean_hashed
    WHERE event_type IN ('transaction_success', 'transaction_failed')
    GROUP BY subscriber
    HAVING count(*) FILTER (WHERE event_type = 'transaction_success') = 0
       AND count(*) FILTER (WHERE event_type = 'transaction_failed') >= 3
)
SELECT 'total' AS kind, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS subscriber,
       CAST(NULL AS BIGINT) AS failures,
       (SELECT count(*) FROM blocked) AS blocked_total,
       (SELECT round_even(avg(failures) * 10, 0) / 10 FROM blocked) AS mean_failures,
       (SELECT max(failures) FROM blocked) AS max_failures,
       (SELECT count(*) FROM impact) AS slots_affected,
       (SELECT max(impacted_subscribers) FROM impact) AS peak_impacted
UNION ALL
SELECT 'top_blocked', CAST(rank AS INTEGER), subscriber, failures, NULL, NULL, NULL, NULL, NULL
FROM (SELECT *, row_number() OVER (ORDER BY failures DESC, subscriber) AS rank FROM blocked)
WHERE rank <= 5
