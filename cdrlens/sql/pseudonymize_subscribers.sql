SELECT subscriber, count(*) AS n_records FROM clean_hashed GROUP BY subscriber
