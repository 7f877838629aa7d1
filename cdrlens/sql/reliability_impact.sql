SELECT offer_code, attempts_total, days_present,
       (SELECT count(*) FROM osum) AS n_offers,
       (SELECT count(*) FILTER (WHERE reliable) FROM osum) AS n_reliable
FROM osum
WHERE attempts_total >= 100 AND NOT reliable
