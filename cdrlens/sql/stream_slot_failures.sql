SELECT c.slot, c.failures_in_slot, c.dominant_cause, c.dominant_cause_share_pct,
       i.impacted_subscribers, i.retrying_subscribers
FROM slot_causes c JOIN impact i ON i.slot = c.slot
WHERE c.failures_in_slot > 0
