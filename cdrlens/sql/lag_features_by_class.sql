, cls AS (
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
)
SELECT *,
    lag(revenue, 2) OVER w AS revenue_lag_1h,
    lag(revenue, 4) OVER w AS revenue_lag_2h,
    lag(revenue, 48) OVER w AS revenue_lag_24h,
    CASE WHEN count(revenue) OVER w6 = 6 THEN avg(revenue) OVER w6 END AS revenue_mean_3h,
    CASE WHEN count(revenue) OVER w12 = 12 THEN avg(revenue) OVER w12 END AS revenue_mean_6h,
    lead(revenue, 1) OVER w AS revenue_target,
    CAST(lag(transactions, 2) OVER w AS DOUBLE) AS transactions_lag_1h,
    CAST(lag(transactions, 4) OVER w AS DOUBLE) AS transactions_lag_2h,
    CAST(lag(transactions, 48) OVER w AS DOUBLE) AS transactions_lag_24h,
    CASE WHEN count(transactions) OVER w6 = 6 THEN avg(transactions) OVER w6 END AS transactions_mean_3h,
    CASE WHEN count(transactions) OVER w12 = 12 THEN avg(transactions) OVER w12 END AS transactions_mean_6h,
    CAST(lead(transactions, 1) OVER w AS DOUBLE) AS transactions_target,
    lag(failure_rate, 2) OVER w AS failure_rate_lag_1h,
    lag(failure_rate, 4) OVER w AS failure_rate_lag_2h,
    lag(failure_rate, 48) OVER w AS failure_rate_lag_24h,
    CASE WHEN count(failure_rate) OVER w6 = 6 THEN avg(failure_rate) OVER w6 END AS failure_rate_mean_3h,
    CASE WHEN count(failure_rate) OVER w12 = 12 THEN avg(failure_rate) OVER w12 END AS failure_rate_mean_6h,
    lead(failure_rate, 1) OVER w AS failure_rate_target
FROM cls
WINDOW w AS (PARTITION BY service_class ORDER BY slot),
       w6 AS (PARTITION BY service_class ORDER BY slot ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
       w12 AS (PARTITION BY service_class ORDER BY slot ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY lag(revenue, 48) OVER w IS NOT NULL AND lead(revenue, 1) OVER w IS NOT NULL
