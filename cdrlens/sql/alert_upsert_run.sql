-- standalone: the protected merge of the alert batch into the stored alert table.
WITH stored AS (
    SELECT alert_id, make_timestamp(epoch_us(slot)) AS slot, period, alert_type,
           CASE WHEN isnan(revenue_deviation_pct) THEN NULL ELSE revenue_deviation_pct END AS revenue_deviation_pct,
           CASE WHEN isnan(revenue_residual) THEN NULL ELSE revenue_residual END AS revenue_residual,
           failures_in_slot, impacted_subscribers, retrying_subscribers, dominant_cause,
           CASE WHEN isnan(dominant_cause_share_pct) THEN NULL ELSE dominant_cause_share_pct END AS dominant_cause_share_pct,
           CAST(out_of_range AS INTEGER) AS out_of_range,
           CASE WHEN isnan(failure_rate_actual) THEN NULL ELSE failure_rate_actual END AS failure_rate_actual,
           CASE WHEN isnan(failure_rate_forecast) THEN NULL ELSE failure_rate_forecast END AS failure_rate_forecast,
           CASE WHEN isnan(failure_rate_residual) THEN NULL ELSE failure_rate_residual END AS failure_rate_residual,
           alert_status
    FROM alert_index
),
batch AS (
    SELECT DISTINCT
           strftime(make_timestamp(epoch_us(slot)), '%Y-%m-%dT%H:%M:%S') || '_' || period || '_' || coalesce(alert_type, 'None') AS alert_id,
           make_timestamp(epoch_us(slot)) AS slot, period, alert_type,
           CASE WHEN isnan(revenue_deviation_pct) THEN NULL ELSE revenue_deviation_pct END AS revenue_deviation_pct,
           CASE WHEN isnan(revenue_residual) THEN NULL ELSE revenue_residual END AS revenue_residual,
           failures_in_slot, impacted_subscribers, retrying_subscribers, dominant_cause,
           CASE WHEN isnan(dominant_cause_share_pct) THEN NULL ELSE dominant_cause_share_pct END AS dominant_cause_share_pct,
           CAST(out_of_range AS INTEGER) AS out_of_range,
           CASE WHEN isnan(failure_rate_actual) THEN NULL ELSE failure_rate_actual END AS failure_rate_actual,
           CASE WHEN isnan(failure_rate_forecast) THEN NULL ELSE failure_rate_forecast END AS failure_rate_forecast,
           CASE WHEN isnan(failure_rate_residual) THEN NULL ELSE failure_rate_residual END AS failure_rate_residual,
           alert_status
    FROM alert_batch
)
SELECT s.* FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.slot = s.slot AND b.period = s.period
                  AND b.alert_type IS NOT DISTINCT FROM s.alert_type)
UNION ALL
SELECT coalesce(s.alert_id, b.alert_id) AS alert_id, b.slot, b.period, b.alert_type,
       b.revenue_deviation_pct, b.revenue_residual, b.failures_in_slot, b.impacted_subscribers,
       b.retrying_subscribers, b.dominant_cause, b.dominant_cause_share_pct, b.out_of_range,
       b.failure_rate_actual, b.failure_rate_forecast, b.failure_rate_residual,
       coalesce(s.alert_status, b.alert_status) AS alert_status
FROM batch b LEFT JOIN stored s
  ON b.slot = s.slot AND b.period = s.period AND b.alert_type IS NOT DISTINCT FROM s.alert_type
