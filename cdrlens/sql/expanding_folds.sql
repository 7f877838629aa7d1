, numbered AS (
    SELECT slot, row_number() OVER (ORDER BY slot) - 1 AS p, count(*) OVER () AS n
    FROM split WHERE period IN ('calibration', 'test_aveugle')
),
folds AS (
    SELECT CAST(f.fold AS INTEGER) AS fold, slot,
           CASE WHEN p < n - (6 - f.fold) * (n // 6) THEN 'train'
                WHEN p < n - (5 - f.fold) * (n // 6) THEN 'test' END AS role
    FROM numbered, range(1, 6) f(fold)
)
SELECT * FROM folds WHERE role IS NOT NULL
