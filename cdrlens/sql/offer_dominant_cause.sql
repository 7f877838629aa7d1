, per_cause AS (
    SELECT offer AS offer_code, error_description AS cause,
           count(*) FILTER (WHERE event_type = 'transaction_failed') AS n
    FROM clean
    WHERE event_type IN ('transaction_success', 'transaction_failed') AND offer <> ''
    GROUP BY ALL
)
SELECT offer_code, sum(n) AS failures,
       arg_min(cause, (-n, cause)) FILTER (WHERE n > 0) AS dominant_cause,
       coalesce(max(n) FILTER (WHERE n > 0) * 1.0 / nullif(sum(n), 0), 0.0) AS dominant_share
FROM per_cause
GROUP BY offer_code
