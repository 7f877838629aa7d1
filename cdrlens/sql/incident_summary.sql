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
ranges AS (
    SELECT slot, CAST(revenue_features_out <> '' AS INTEGER) AS revenue_out_of_range, CAST(transactions_features_out <> '' AS INTEGER) AS transactions_out_of_range, CAST(failure_rate_features_out <> '' AS INTEGER) AS failure_rate_out_of_range,
           revenue_features_out, transactions_features_out, failure_rate_features_out
    FROM (
        SELECT s.slot,
           concat_ws(', ', CASE WHEN s.revenue_lag_1h < b.lo_revenue_lag_1h OR s.revenue_lag_1h > b.hi_revenue_lag_1h THEN 'revenue_lag_1h' END, CASE WHEN s.revenue_lag_2h < b.lo_revenue_lag_2h OR s.revenue_lag_2h > b.hi_revenue_lag_2h THEN 'revenue_lag_2h' END, CASE WHEN s.revenue_lag_24h < b.lo_revenue_lag_24h OR s.revenue_lag_24h > b.hi_revenue_lag_24h THEN 'revenue_lag_24h' END, CASE WHEN s.revenue_mean_3h < b.lo_revenue_mean_3h OR s.revenue_mean_3h > b.hi_revenue_mean_3h THEN 'revenue_mean_3h' END, CASE WHEN s.revenue_mean_6h < b.lo_revenue_mean_6h OR s.revenue_mean_6h > b.hi_revenue_mean_6h THEN 'revenue_mean_6h' END, CASE WHEN s.transactions_lag_1h < b.lo_transactions_lag_1h OR s.transactions_lag_1h > b.hi_transactions_lag_1h THEN 'transactions_lag_1h' END, CASE WHEN s.transactions_mean_3h < b.lo_transactions_mean_3h OR s.transactions_mean_3h > b.hi_transactions_mean_3h THEN 'transactions_mean_3h' END, CASE WHEN s.failure_rate_lag_1h < b.lo_failure_rate_lag_1h OR s.failure_rate_lag_1h > b.hi_failure_rate_lag_1h THEN 'failure_rate_lag_1h' END, CASE WHEN s.failure_rate_mean_3h < b.lo_failure_rate_mean_3h OR s.failure_rate_mean_3h > b.hi_failure_rate_mean_3h THEN 'failure_rate_mean_3h' END, CASE WHEN s.hour_of_day < b.lo_hour_of_day OR s.hour_of_day > b.hi_hour_of_day THEN 'hour_of_day' END, CASE WHEN s.weekday < b.lo_weekday OR s.weekday > b.hi_weekday THEN 'weekday' END, CASE WHEN s.is_weekend < b.lo_is_weekend OR s.is_weekend > b.hi_is_weekend THEN 'is_weekend' END) AS revenue_features_out,
           concat_ws(', ', CASE WHEN s.transactions_lag_1h < b.lo_transactions_lag_1h OR s.transactions_lag_1h > b.hi_transactions_lag_1h THEN 'transactions_lag_1h' END, CASE WHEN s.transactions_lag_2h < b.lo_transactions_lag_2h OR s.transactions_lag_2h > b.hi_transactions_lag_2h THEN 'transactions_lag_2h' END, CASE WHEN s.transactions_lag_24h < b.lo_transactions_lag_24h OR s.transactions_lag_24h > b.hi_transactions_lag_24h THEN 'transactions_lag_24h' END, CASE WHEN s.transactions_mean_3h < b.lo_transactions_mean_3h OR s.transactions_mean_3h > b.hi_transactions_mean_3h THEN 'transactions_mean_3h' END, CASE WHEN s.transactions_mean_6h < b.lo_transactions_mean_6h OR s.transactions_mean_6h > b.hi_transactions_mean_6h THEN 'transactions_mean_6h' END, CASE WHEN s.revenue_lag_1h < b.lo_revenue_lag_1h OR s.revenue_lag_1h > b.hi_revenue_lag_1h THEN 'revenue_lag_1h' END, CASE WHEN s.revenue_mean_3h < b.lo_revenue_mean_3h OR s.revenue_mean_3h > b.hi_revenue_mean_3h THEN 'revenue_mean_3h' END, CASE WHEN s.failure_rate_lag_1h < b.lo_failure_rate_lag_1h OR s.failure_rate_lag_1h > b.hi_failure_rate_lag_1h THEN 'failure_rate_lag_1h' END, CASE WHEN s.failure_rate_mean_3h < b.lo_failure_rate_mean_3h OR s.failure_rate_mean_3h > b.hi_failure_rate_mean_3h THEN 'failure_rate_mean_3h' END, CASE WHEN s.hour_of_day < b.lo_hour_of_day OR s.hour_of_day > b.hi_hour_of_day THEN 'hour_of_day' END, CASE WHEN s.weekday < b.lo_weekday OR s.weekday > b.hi_weekday THEN 'weekday' END, CASE WHEN s.is_weekend < b.lo_is_weekend OR s.is_weekend > b.hi_is_weekend THEN 'is_weekend' END) AS transactions_features_out,
           concat_ws(', ', CASE WHEN s.failure_rate_lag_1h < b.lo_failure_rate_lag_1h OR s.failure_rate_lag_1h > b.hi_failure_rate_lag_1h THEN 'failure_rate_lag_1h' END, CASE WHEN s.failure_rate_lag_2h < b.lo_failure_rate_lag_2h OR s.failure_rate_lag_2h > b.hi_failure_rate_lag_2h THEN 'failure_rate_lag_2h' END, CASE WHEN s.failure_rate_lag_24h < b.lo_failure_rate_lag_24h OR s.failure_rate_lag_24h > b.hi_failure_rate_lag_24h THEN 'failure_rate_lag_24h' END, CASE WHEN s.failure_rate_mean_3h < b.lo_failure_rate_mean_3h OR s.failure_rate_mean_3h > b.hi_failure_rate_mean_3h THEN 'failure_rate_mean_3h' END, CASE WHEN s.failure_rate_mean_6h < b.lo_failure_rate_mean_6h OR s.failure_rate_mean_6h > b.hi_failure_rate_mean_6h THEN 'failure_rate_mean_6h' END, CASE WHEN s.revenue_lag_1h < b.lo_revenue_lag_1h OR s.revenue_lag_1h > b.hi_revenue_lag_1h THEN 'revenue_lag_1h' END, CASE WHEN s.revenue_lag_2h < b.lo_revenue_lag_2h OR s.revenue_lag_2h > b.hi_revenue_lag_2h THEN 'revenue_lag_2h' END, CASE WHEN s.revenue_lag_24h < b.lo_revenue_lag_24h OR s.revenue_lag_24h > b.hi_revenue_lag_24h THEN 'revenue_lag_24h' END, CASE WHEN s.revenue_mean_3h < b.lo_revenue_mean_3h OR s.revenue_mean_3h > b.hi_revenue_mean_3h THEN 'revenue_mean_3h' END, CASE WHEN s.revenue_mean_6h < b.lo_revenue_mean_6h OR s.revenue_mean_6h > b.hi_revenue_mean_6h THEN 'revenue_mean_6h' END, CASE WHEN s.transactions_lag_1h < b.lo_transactions_lag_1h OR s.transactions_lag_1h > b.hi_transactions_lag_1h THEN 'transactions_lag_1h' END, CASE WHEN s.transactions_lag_2h < b.lo_transactions_lag_2h OR s.transactions_lag_2h > b.hi_transactions_lag_2h THEN 'transactions_lag_2h' END, CASE WHEN s.transactions_lag_24h < b.lo_transactions_lag_24h OR s.transactions_lag_24h > b.hi_transactions_lag_24h THEN 'transactions_lag_24h' END, CASE WHEN s.transactions_mean_3h < b.lo_transactions_mean_3h OR s.transactions_mean_3h > b.hi_transactions_mean_3h THEN 'transactions_mean_3h' END, CASE WHEN s.transactions_mean_6h < b.lo_transactions_mean_6h OR s.transactions_mean_6h > b.hi_transactions_mean_6h THEN 'transactions_mean_6h' END, CASE WHEN s.hour_of_day < b.lo_hour_of_day OR s.hour_of_day > b.hi_hour_of_day THEN 'hour_of_day' END, CASE WHEN s.weekday < b.lo_weekday OR s.weekday > b.hi_weekday THEN 'weekday' END, CASE WHEN s.is_weekend < b.lo_is_weekend OR s.is_weekend > b.hi_is_weekend THEN 'is_weekend' END) AS failure_rate_features_out
        FROM split s, calibration_bounds b
        WHERE s.period = 'validation_retrospective'
    )
)
SELECT count(*) AS total_slots,
       count(*) FILTER (WHERE abs(d.revenue_deviation_pct) >= 27.7) AS alert_slots,
       0.5 * count(*) FILTER (WHERE abs(d.revenue_deviation_pct) >= 27.7) AS hours_in_alert,
       round_even(coalesce(sum(d.revenue_residual) FILTER (WHERE abs(d.revenue_deviation_pct) >= 27.7), 0.0) * 100, 0) / 100
           AS alert_residual_sum,
       count(*) FILTER (WHERE r.revenue_out_of_range = 1) AS out_of_range_slots,
       (SELECT arg_min(offer_code, (-revenue_total, offer_code)) FROM osum) AS top_offer_revenue,
       (SELECT arg_min(offer_code, (-attempts_total, offer_code)) FROM osum) AS top_offer_attempts
FROM deviation d JOIN ranges r ON r.slot = d.slot
WHERE d.period = 'validation_retrospective'
