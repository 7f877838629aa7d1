, pairs AS (
    SELECT 'revenue' AS target, revenue_actual AS a, revenue_forecast AS f FROM standin WHERE period = 'test_aveugle'
    UNION ALL
    SELECT 'transactions', transactions_actual, transactions_forecast FROM standin WHERE period = 'test_aveugle'
    UNION ALL
    SELECT 'failure_rate', failure_rate_actual, failure_rate_forecast FROM standin WHERE period = 'test_aveugle'
)
SELECT target, count(*) AS n, avg(abs(a - f)) AS mae, sqrt(avg((a - f) * (a - f))) AS rmse,
       1 - sum((a - f) * (a - f)) / nullif(sum((a - m) * (a - m)), 0) AS r2
FROM (SELECT *, avg(a) OVER (PARTITION BY target) AS m FROM pairs)
GROUP BY target
