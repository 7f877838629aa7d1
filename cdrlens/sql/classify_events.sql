SELECT msg, any_value(event_type) AS event_type, count(*) AS n_records
FROM typed
GROUP BY msg
