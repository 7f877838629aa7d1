, offer_days AS (
    SELECT date, offer AS offer_code, max(offer_name) AS offer_name, count(*) AS attempts,
           round_even(coalesce(sum(price) FILTER (WHERE event_type = 'transaction_success'), 0) * 100, 0) / 100 AS revenue
    FROM clean
    WHERE date IS NOT NULL AND event_type IN ('transaction_success', 'transaction_failed') AND offer <> ''
    GROUP BY date, offer
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY offer_code ORDER BY date) AS rn,
           count(*) OVER (PARTITION BY offer_code) AS n
    FROM offer_days d
    WHERE NOT EXISTS (SELECT 1 FROM incident_ranges i
                      WHERE d.date BETWEEN CAST(i.start_ts AS DATE) AND CAST(i.end_ts AS DATE))
),
ends AS (
    SELECT offer_code, max(offer_name) AS offer_name, count(*) AS days_present, sum(attempts) AS volume_total,
           avg(attempts) FILTER (WHERE rn <= CASE WHEN n >= 10 THEN 5 ELSE n // 2 END) AS vs,
           avg(attempts) FILTER (WHERE rn > CASE WHEN n >= 10 THEN n - 5 ELSE n // 2 END) AS ve,
           avg(revenue) FILTER (WHERE rn <= CASE WHEN n >= 10 THEN 5 ELSE n // 2 END) AS rs,
           avg(revenue) FILTER (WHERE rn > CASE WHEN n >= 10 THEN n - 5 ELSE n // 2 END) AS re
    FROM kept GROUP BY offer_code
),
changes AS (
    SELECT *, days_present >= 10 AND volume_total >= 1000 AS reliable,
           CASE WHEN days_present <= 1 THEN NULL WHEN vs = 0 THEN 0.0 ELSE (ve - vs) / vs END AS vc,
           CASE WHEN days_present <= 1 THEN NULL WHEN rs = 0 THEN 0.0 ELSE (re - rs) / rs END AS rc
    FROM ends
)
SELECT offer_code, offer_name, days_present, volume_total, reliable,
       round_even(vc * 100 * 10, 0) / 10 AS volume_change_pct,
       CASE WHEN NOT reliable THEN 'non_evaluable' WHEN vc > 0.10 THEN 'hausse'
            WHEN vc < -0.10 THEN 'baisse' ELSE 'stable' END AS volume_trend,
       round_even(rc * 100 * 10, 0) / 10 AS revenue_change_pct,
       CASE WHEN NOT reliable THEN 'non_evaluable' WHEN rc > 0.10 THEN 'hausse'
            WHEN rc < -0.10 THEN 'baisse' ELSE 'stable' END AS revenue_trend,
       round_even(rs * 10, 0) / 10 AS revenue_start_mean,
       round_even(re * 10, 0) / 10 AS revenue_end_mean
FROM changes
