SELECT "timestamp", service_class, subscriber, offer, price, result_code, msg, short_code, parameters,
       count(*) AS n_copies
FROM fields
GROUP BY ALL
