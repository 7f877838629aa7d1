, flags AS (
    SELECT revenue_lag_1h > 0 AND (revenue_actual - revenue_lag_1h) / revenue_lag_1h <= -0.20 AS actual_drop,
           revenue_lag_1h > 0 AND (revenue_forecast - revenue_lag_1h) / revenue_lag_1h <= -0.20 AS predicted_drop
    FROM standin WHERE period = 'test_aveugle'
),
counts AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE actual_drop) AS n_actual_drops,
           count(*) FILTER (WHERE predicted_drop) AS n_predicted_drops,
           count(*) FILTER (WHERE actual_drop AND predicted_drop) AS both_drops
    FROM flags
),
rates AS (
    SELECT *,
           CASE WHEN n_actual_drops = 0 THEN NULL ELSE coalesce(both_drops * 1.0 / nullif(n_predicted_drops, 0), 0.0) END AS "precision",
           CASE WHEN n_actual_drops = 0 THEN NULL ELSE both_drops * 1.0 / n_actual_drops END AS recall
    FROM counts
)
SELECT n_rows, n_actual_drops, n_predicted_drops, "precision", recall,
       CASE WHEN n_actual_drops = 0 THEN NULL
            ELSE coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0.0) END AS f1
FROM rates
