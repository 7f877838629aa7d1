SELECT offer_code, revenue_trend, revenue_change_pct,
       (SELECT count(*) FILTER (WHERE revenue_trend = 'non_evaluable') FROM otrend) AS n_non_evaluable
FROM otrend
WHERE revenue_trend IN ('hausse', 'baisse')
