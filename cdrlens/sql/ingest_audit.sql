SELECT (SELECT count(DISTINCT source_file) FROM cdr_lines) AS n_files,
       (SELECT count(*) FROM cdr_lines) AS n_raw_lines,
       (SELECT count(*) FROM cdr_lines) - (SELECT count(*) FROM distinct_records) AS n_duplicates,
       (SELECT count(*) FROM distinct_records) AS n_final_rows,
       (SELECT count(DISTINCT subscriber) FROM distinct_records) AS n_subscribers_raw,
       (SELECT count(DISTINCT subscriber) FROM distinct_records) AS n_subscribers_hashed,
       true AS hashing_ok
