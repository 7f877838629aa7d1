SELECT slot, revenue_actual, revenue_forecast, revenue_residual, revenue_deviation_pct
FROM deviation
WHERE period = 'validation_retrospective'
