SELECT offer, any_value(offer_name) AS offer_name, count(*) AS n_records
FROM clean
GROUP BY offer
