SELECT d.slot,
       CASE WHEN abs(d.revenue_deviation_pct) >= 27.7 AND d.failure_rate_residual >= 0.15 THEN 'ca_et_taux_echec'
            WHEN abs(d.revenue_deviation_pct) >= 27.7 THEN 'ca' ELSE 'taux_echec' END AS alert_type,
       d.revenue_deviation_pct, d.revenue_residual,
       coalesce(c.failures_in_slot, 0) AS failures_in_slot,
       coalesce(c.dominant_cause, 'aucun echec identifie sur ce creneau') AS dominant_cause,
       coalesce(c.dominant_cause_share_pct, 0.0) AS dominant_cause_share_pct,
       d.failure_rate_actual, d.failure_rate_forecast, d.failure_rate_residual
FROM deviation d
LEFT JOIN slot_causes c ON c.slot = d.slot
WHERE d.period = 'test_aveugle'
  AND (abs(d.revenue_deviation_pct) >= 27.7 OR d.failure_rate_residual >= 0.15)
