, calibration_bounds AS (
    SELECT min(failure_rate_lag_1h) AS lo_failure_rate_lag_1h, max(failure_rate_lag_1h) AS hi_failure_rate_lag_1h,
           min(failure_rate_lag_24h) AS lo_failure_rate_lag_24h, max(failure_rate_lag_24h) AS hi_failure_rate_lag_24h,
           min(failure_rate_lag_2h) AS lo_failure_rate_lag_2h, max(failure_rate_lag_2h) AS hi_failure_rate_lag_2h,
           min(failure_rate_mean_3h) AS lo_failure_rate_mean_3h, max(failure_rate_mean_3h) AS hi_failure_rate_mean_3h,
           min(failure_rate_mean_6h) AS lo_failure_rate_mean_6h, max(failure_rate_mean_6h) AS hi_failure_rate_mean_6h,
           min(hour_of_day) AS lo_hour_of_day, max(hour_of_day) AS hi_hour_of_day,
           min(is_weekend) AS lo_is_weekend, max(is_weekend) AS hi_is_weekend,
           min(revenue_lag_1h) AS lo_revenue_lag_1h, max(revenue_lag_1h) AS hi_revenue_lag_1h,
           min(revenue_lag_24h) AS lo_revenue_lag_24h, max(revenue_lag_24h) AS hi_revenue_lag_24h,
           min(revenue_lag_2h) AS lo_revenue_lag_2h, max(revenue_lag_2h) AS hi_revenue_lag_2h,
           min(revenue_mean_3h) AS lo_revenue_mean_3h, max(revenue_mean_3h) AS hi_revenue_mean_3h,
           min(revenue_mean_6h) AS lo_revenue_mean_6h, max(revenue_mean_6h) AS hi_revenue_mean_6h,
           min(transactions_lag_1h) AS lo_transactions_lag_1h, max(transactions_lag_1h) AS hi_transactions_lag_1h,
           min(transactions_lag_24h) AS lo_transactions_lag_24h, max(transactions_lag_24h) AS hi_transactions_lag_24h,
           min(transactions_lag_2h) AS lo_transactions_lag_2h, max(transactions_lag_2h) AS hi_transactions_lag_2h,
           min(transactions_mean_3h) AS lo_transactions_mean_3h, max(transactions_mean_3h) AS hi_transactions_mean_3h,
           min(transactions_mean_6h) AS lo_transactions_mean_6h, max(transactions_mean_6h) AS hi_transactions_mean_6h,
           min(weekday) AS lo_weekday, max(weekday) AS hi_weekday
    FROM split WHERE period = 'calibration'
),
ranges_retro AS (
    SELECT s.slot, CAST(concat_ws(', ', CASE WHEN s.revenue_lag_1h < b.lo_revenue_lag_1h OR s.revenue_lag_1h > b.hi_revenue_lag_1h THEN 'revenue_lag_1h' END, CASE WHEN s.revenue_lag_2h < b.lo_revenue_lag_2h OR s.revenue_lag_2h > b.hi_revenue_lag_2h THEN 'revenue_lag_2h' END, CASE WHEN s.revenue_lag_24h < b.lo_revenue_lag_24h OR s.revenue_lag_24h > b.hi_revenue_lag_24h THEN 'revenue_lag_24h' END, CASE WHEN s.revenue_mean_3h < b.lo_revenue_mean_3h OR s.revenue_mean_3h > b.hi_revenue_mean_3h THEN 'revenue_mean_3h' END, CASE WHEN s.revenue_mean_6h < b.lo_revenue_mean_6h OR s.revenue_mean_6h > b.hi_revenue_mean_6h THEN 'revenue_mean_6h' END, CASE WHEN s.transactions_lag_1h < b.lo_transactions_lag_1h OR s.transactions_lag_1h > b.hi_transactions_lag_1h THEN 'transactions_lag_1h' END, CASE WHEN s.transactions_mean_3h < b.lo_transactions_mean_3h OR s.transactions_mean_3h > b.hi_transactions_mean_3h THEN 'transactions_mean_3h' END, CASE WHEN s.failure_rate_lag_1h < b.lo_failure_rate_lag_1h OR s.failure_rate_lag_1h > b.hi_failure_rate_lag_1h THEN 'failure_rate_lag_1h' END, CASE WHEN s.failure_rate_mean_3h < b.lo_failure_rate_mean_3h OR s.failure_rate_mean_3h > b.hi_failure_rate_mean_3h THEN 'failure_rate_mean_3h' END, CASE WHEN s.hour_of_day < b.lo_hour_of_day OR s.hour_of_day > b.hi_hour_of_day THEN 'hour_of_day' END, CASE WHEN s.weekday < b.lo_weekday OR s.weekday > b.hi_weekday THEN 'weekday' END, CASE WHEN s.is_weekend < b.lo_is_weekend OR s.is_weekend > b.hi_is_weekend THEN 'is_weekend' END) <> '' AS INTEGER) AS revenue_out_of_range
    FROM split s, calibration_bounds b
    WHERE s.period = 'validation_retrospective'
),
ranges_blind AS (
    SELECT s.slot, CAST(concat_ws(', ', CASE WHEN s.revenue_lag_1h < b.lo_revenue_lag_1h OR s.revenue_lag_1h > b.hi_revenue_lag_1h THEN 'revenue_lag_1h' END, CASE WHEN s.revenue_lag_2h < b.lo_revenue_lag_2h OR s.revenue_lag_2h > b.hi_revenue_lag_2h THEN 'revenue_lag_2h' END, CASE WHEN s.revenue_lag_24h < b.lo_revenue_lag_24h OR s.revenue_lag_24h > b.hi_revenue_lag_24h THEN 'revenue_lag_24h' END, CASE WHEN s.revenue_mean_3h < b.lo_revenue_mean_3h OR s.revenue_mean_3h > b.hi_revenue_mean_3h THEN 'revenue_mean_3h' END, CASE WHEN s.revenue_mean_6h < b.lo_revenue_mean_6h OR s.revenue_mean_6h > b.hi_revenue_mean_6h THEN 'revenue_mean_6h' END, CASE WHEN s.transactions_lag_1h < b.lo_transactions_lag_1h OR s.transactions_lag_1h > b.hi_transactions_lag_1h THEN 'transactions_lag_1h' END, CASE WHEN s.transactions_mean_3h < b.lo_transactions_mean_3h OR s.transactions_mean_3h > b.hi_transactions_mean_3h THEN 'transactions_mean_3h' END, CASE WHEN s.failure_rate_lag_1h < b.lo_failure_rate_lag_1h OR s.failure_rate_lag_1h > b.hi_failure_rate_lag_1h THEN 'failure_rate_lag_1h' END, CASE WHEN s.failure_rate_mean_3h < b.lo_failure_rate_mean_3h OR s.failure_rate_mean_3h > b.hi_failure_rate_mean_3h THEN 'failure_rate_mean_3h' END, CASE WHEN s.hour_of_day < b.lo_hour_of_day OR s.hour_of_day > b.hi_hour_of_day THEN 'hour_of_day' END, CASE WHEN s.weekday < b.lo_weekday OR s.weekday > b.hi_weekday THEN 'weekday' END, CASE WHEN s.is_weekend < b.lo_is_weekend OR s.is_weekend > b.hi_is_weekend THEN 'is_weekend' END) <> '' AS INTEGER) AS revenue_out_of_range
    FROM split s, calibration_bounds b
    WHERE s.period = 'test_aveugle'
)
SELECT d.slot, 'validation_retrospective' AS period, CAST(NULL AS VARCHAR) AS alert_type,
       d.revenue_deviation_pct, d.revenue_residual,
       coalesce(c.failures_in_slot, 0) AS failures_in_slot,
       coalesce(i.impacted_subscribers, 0) AS impacted_subscribers,
       coalesce(i.retrying_subscribers, 0) AS retrying_subscribers,
       coalesce(c.dominant_cause, 'aucun echec identifie sur ce creneau') AS dominant_cause,
       coalesce(c.dominant_cause_share_pct, 0.0) AS dominant_cause_share_pct,
       r.revenue_out_of_range AS out_of_range,
       CAST(NULL AS DOUBLE) AS failure_rate_actual, CAST(NULL AS DOUBLE) AS failure_rate_forecast,
       CAST(NULL AS DOUBLE) AS failure_rate_residual, 'active' AS alert_status
FROM deviation d
LEFT JOIN impact i ON i.slot = d.slot
LEFT JOIN slot_causes c ON c.slot = d.slot
LEFT JOIN ranges_retro r ON r.slot = d.slot
WHERE d.period = 'validation_retrospective' AND abs(d.revenue_deviation_pct) >= 27.7
UNION ALL
SELECT d.slot, 'test_aveugle',
       CASE WHEN abs(d.revenue_deviation_pct) >= 27.7 AND d.failure_rate_residual >= 0.15 THEN 'ca_et_taux_echec'
            WHEN abs(d.revenue_deviation_pct) >= 27.7 THEN 'ca' ELSE 'taux_echec' END,
       d.revenue_deviation_pct, d.revenue_residual,
       coalesce(c.failures_in_slot, 0), NULL, NULL,
       coalesce(c.dominant_cause, 'aucun echec identifie sur ce creneau'),
       coalesce(c.dominant_cause_share_pct, 0.0),
       r.revenue_out_of_range,
       d.failure_rate_actual, d.failure_rate_forecast, d.failure_rate_residual, 'active'
FROM deviation d
LEFT JOIN slot_causes c ON c.slot = d.slot
LEFT JOIN ranges_blind r ON r.slot = d.slot
WHERE d.period = 'test_aveugle' AND (abs(d.revenue_deviation_pct) >= 27.7 OR d.failure_rate_residual >= 0.15)
