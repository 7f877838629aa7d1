, every_line AS (
    SELECT f.source_file, f.line_no,
           try_strptime(f."timestamp", '%Y-%m-%d %H:%M:%S') AS ts,
           f.service_class,
           CASE WHEN f.subscriber = '' THEN '' ELSE lower(sha256(p.opad || unhex(sha256(p.ipad || encode(f.subscriber))))) END AS subscriber,
           f.offer,
           CASE WHEN isnan(try_cast(f.price AS DOUBLE)) OR isinf(try_cast(f.price AS DOUBLE)) THEN NULL
                ELSE try_cast(f.price AS DOUBLE) END AS price,
           CASE WHEN try_cast(trim(f.result_code) AS DOUBLE) = floor(try_cast(trim(f.result_code) AS DOUBLE))
                 AND NOT isinf(try_cast(trim(f.result_code) AS DOUBLE))
                THEN CAST(try_cast(trim(f.result_code) AS DOUBLE) AS BIGINT) END AS result_code,
           f.msg, f.short_code, f.parameters,
           CASE WHEN f.msg = 'Suivi conso' THEN 'consultation' WHEN f.msg = 'success' THEN 'transaction_success'
                WHEN f.msg <> '' THEN 'transaction_failed' ELSE 'unknown' END AS event_type
    FROM fields f, pads p
)
SELECT l.*,
       CASE WHEN l.offer = '' THEN NULL ELSE coalesce(c.offer_name, l.offer) END AS offer_name,
       CASE WHEN l.event_type <> 'transaction_failed' THEN NULL
            WHEN l.result_code IS NULL THEN l.msg
            ELSE coalesce(e.description, 'Code non documente (' || CAST(l.result_code AS VARCHAR) || ')') END AS error_description
FROM every_line l
LEFT JOIN offer_catalogue c ON c.offer = l.offer
LEFT JOIN error_codes e ON CAST(e.result_code AS BIGINT) = l.result_code
