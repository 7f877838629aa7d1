, boards AS (
    SELECT 'revenue' AS board, offer_code, offer_name, revenue_total AS value, 5 AS k FROM osum
    UNION ALL SELECT 'attempts', offer_code, offer_name, attempts_total, 5 FROM osum
    UNION ALL SELECT 'attempts_top10', offer_code, offer_name, attempts_total, 10 FROM osum
    UNION ALL SELECT 'success_rate', offer_code, offer_name, success_rate, 5 FROM osum WHERE reliable
    UNION ALL SELECT 'failures', offer_code, offer_name, failures_total, 5 FROM osum
)
SELECT board, CAST(rank AS INTEGER) AS rank, offer_code, offer_name, CAST(value AS DOUBLE) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY board ORDER BY value DESC, offer_code) AS rank FROM boards)
WHERE rank <= k
