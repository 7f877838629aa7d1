SELECT nullif(load, DATE '9999-12-31') AS arrival_day,
       n_files, n_lines, n_new, n_lines - n_new AS n_repeated, n_late, n_dates,
       sum(n_new) OVER (ORDER BY load)::BIGINT AS table_rows
FROM (
    SELECT load, count(DISTINCT source_file) AS n_files, count(*) AS n_lines
    FROM (SELECT source_file, coalesce(try_strptime(regexp_extract(source_file, '^cdr_n\d+_(\d{8})\d\d\.cdr$', 1), '%Y%m%d')::DATE, DATE '9999-12-31') AS load FROM fields)
    GROUP BY load
)
LEFT JOIN (
    SELECT load, count(*) AS n_new, count(*) FILTER (WHERE day < load AND load < DATE '9999-12-31') AS n_late, count(DISTINCT day) AS n_dates
    FROM (
        SELECT min(coalesce(try_strptime(regexp_extract(source_file, '^cdr_n\d+_(\d{8})\d\d\.cdr$', 1), '%Y%m%d')::DATE, DATE '9999-12-31')) AS load,
               CAST(nullif("timestamp", '') AS TIMESTAMP)::DATE AS day
        FROM fields
        GROUP BY "timestamp", service_class, subscriber, offer, price, result_code, msg, short_code, parameters
    )
    GROUP BY load
) USING (load)
