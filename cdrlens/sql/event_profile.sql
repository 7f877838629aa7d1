SELECT 'event_type' AS kind, event_type AS value, count(*) AS n, CAST(NULL AS INTEGER) AS rank
FROM clean GROUP BY event_type
UNION ALL
SELECT 'error_description', value, n, CAST(rank AS INTEGER)
FROM (SELECT error_description AS value, count(*) AS n,
             row_number() OVER (ORDER BY count(*) DESC, error_description) AS rank
      FROM clean WHERE error_description IS NOT NULL GROUP BY error_description)
WHERE rank <= 10
