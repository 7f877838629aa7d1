SELECT slot,
       CASE WHEN row_number() OVER (ORDER BY slot) <= floor(0.8 * count(*) OVER ()) THEN 'train'
            ELSE 'validation' END AS split
FROM split
WHERE period = 'calibration'
