SELECT offer_code,
       CASE WHEN stddev_samp(revenue_total) OVER () > 0 THEN (revenue_total - avg(revenue_total) OVER ()) / stddev_samp(revenue_total) OVER () END AS z_revenue,
       CASE WHEN stddev_samp(success_rate) OVER () > 0 THEN (success_rate - avg(success_rate) OVER ()) / stddev_samp(success_rate) OVER () END AS z_success_rate,
       CASE WHEN stddev_samp(attempts_total) OVER () > 0 THEN (attempts_total - avg(attempts_total) OVER ()) / stddev_samp(attempts_total) OVER () END AS z_attempts,
       CASE WHEN stddev_samp(revenue_change_pct) OVER () > 0 THEN (revenue_change_pct - avg(revenue_change_pct) OVER ()) / stddev_samp(revenue_change_pct) OVER () END AS z_revenue_change
FROM oidx
