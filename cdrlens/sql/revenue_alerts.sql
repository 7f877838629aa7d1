SELECT d.slot, d.revenue_deviation_pct, d.revenue_residual,
       coalesce(c.failures_in_slot, 0) AS failures_in_slot,
       coalesce(i.impacted_subscribers, 0) AS impacted_subscribers,
       coalesce(i.retrying_subscribers, 0) AS retrying_subscribers,
       coalesce(c.dominant_cause, 'aucun echec identifie sur ce creneau') AS dominant_cause,
       coalesce(c.dominant_cause_share_pct, 0.0) AS dominant_cause_share_pct
FROM deviation d
LEFT JOIN impact i ON i.slot = d.slot
LEFT JOIN slot_causes c ON c.slot = d.slot
WHERE d.period = 'validation_retrospective' AND abs(d.revenue_deviation_pct) >= 27.7
