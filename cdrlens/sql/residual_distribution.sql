, holdout AS (
    SELECT *, row_number() OVER (ORDER BY slot) AS rn, count(*) OVER () AS n_cal
    FROM standin WHERE period = 'calibration'
),
pcts AS (
    SELECT round_even(100 * (revenue_actual - revenue_forecast) / revenue_forecast * 100, 0) / 100 AS pct
    FROM holdout
    WHERE rn > floor(0.8 * n_cal) AND revenue_forecast > 1
)
SELECT count(pct) AS n, avg(pct) AS mean, stddev_samp(pct) AS std, min(pct) AS min, max(pct) AS max,
       quantile_cont(abs(pct), 0.50) AS p50, quantile_cont(abs(pct), 0.75) AS p75,
       quantile_cont(abs(pct), 0.80) AS p80, quantile_cont(abs(pct), 0.85) AS p85,
       quantile_cont(abs(pct), 0.90) AS p90, quantile_cont(abs(pct), 0.95) AS p95,
       quantile_cont(abs(pct), 0.99) AS p99
FROM pcts
