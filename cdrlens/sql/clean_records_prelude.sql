-- Shared prelude: raw lines split into nine fields, repeated lines dropped,
-- fields typed and events classified; followed by the body of one query.
-- Subscribers stay raw here: pseudonyms are a one-to-one renaming, so counts
-- and groupings do not change.
WITH fields AS (
    SELECT source_file, line_no,
           coalesce(p[1], '') AS "timestamp", coalesce(p[2], '') AS service_class,
           coalesce(p[3], '') AS subscriber, coalesce(p[4], '') AS offer,
           coalesce(p[5], '') AS price, coalesce(p[6], '') AS result_code,
           coalesce(p[7], '') AS msg, coalesce(p[8], '') AS short_code,
           coalesce(p[9], '') AS parameters
    FROM (SELECT source_file, line_no, string_split(line, ';') AS p FROM cdr_lines)
),
distinct_records AS (
    SELECT DISTINCT "timestamp", service_class, subscriber, offer, price, result_code,
           msg, short_code, parameters
    FROM fields
),
typed AS (
    SELECT CASE WHEN "timestamp" = '' THEN NULL
                ELSE strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts,
           service_class, subscriber, offer,
           CASE WHEN isnan(try_cast(price AS DOUBLE)) OR isinf(try_cast(price AS DOUBLE)) THEN NULL
                ELSE try_cast(price AS DOUBLE) END AS price,
           CASE WHEN try_cast(trim(result_code) AS DOUBLE) = floor(try_cast(trim(result_code) AS DOUBLE))
                 AND NOT isinf(try_cast(trim(result_code) AS DOUBLE))
                THEN CAST(try_cast(trim(result_code) AS DOUBLE) AS BIGINT) END AS result_code,
           result_code AS result_code_text, msg, short_code, parameters,
           CASE WHEN msg = 'Suivi conso' THEN 'consultation'
                WHEN msg = 'success' THEN 'transaction_success'
                WHEN msg <> '' THEN 'transaction_failed'
                ELSE 'unknown' END AS event_type
    FROM distinct_records
),
clean AS (
    SELECT t.*,
           CASE WHEN t.offer = '' THEN NULL ELSE coalesce(c.offer_name, t.offer) END AS offer_name,
           CASE WHEN t.event_type <> 'transaction_failed' THEN NULL
                WHEN t.result_code IS NULL THEN t.msg
                ELSE coalesce(e.description, 'Code non documente (' || CAST(t.result_code AS VARCHAR) || ')')
           END AS error_description,
           CAST(t.ts AS DATE) AS date,
           time_bucket(INTERVAL 30 MINUTE, t.ts) AS slot
    FROM typed t
    LEFT JOIN offer_catalogue c ON c.offer = t.offer
    LEFT JOIN error_codes e ON CAST(e.result_code AS BIGINT) = t.result_code
),
incident_ranges AS (
    SELECT make_timestamp(epoch_us(start_ts)) AS start_ts, make_timestamp(epoch_us(end_ts)) AS end_ts
    FROM incidents
),
series AS (
    SELECT slot,
           CAST(hour(slot) AS INTEGER) AS hour_of_day,
           CAST(isodow(slot) - 1 AS INTEGER) AS weekday,
           CAST(CASE WHEN isodow(slot) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
           count(*) AS events,
           count(*) FILTER (WHERE event_type = 'consultation') AS consultations,
           count(*) FILTER (WHERE event_type IN ('transaction_success', 'transaction_failed')) AS transactions,
           count(*) FILTER (WHERE event_type = 'transaction_success') AS successes,
           count(*) FILTER (WHERE event_type = 'transaction_failed') AS failures,
           coalesce(round_even(count(*) FILTER (WHERE event_type = 'transaction_failed') * 1.0
                / nullif(count(*) FILTER (WHERE event_type IN ('transaction_success', 'transaction_failed')), 0) * 10000, 0) / 10000, 0.0) AS failure_rate,
           round_even(coalesce(sum(price) FILTER (WHERE event_type = 'transaction_success'), 0) * 100, 0) / 100 AS revenue,
           row_number() OVER (ORDER BY slot) - 1 AS position
    FROM clean WHERE ts IS NOT NULL
    GROUP BY slot
),
features AS (
    SELECT *,
        lag(revenue, 2) OVER w AS revenue_lag_1h, lag(revenue, 4) OVER w AS revenue_lag_2h,
        lag(revenue, 48) OVER w AS revenue_lag_24h,
        CASE WHEN count(revenue) OVER w6 = 6 THEN avg(revenue) OVER w6 END AS revenue_mean_3h,
        CASE WHEN count(revenue) OVER w12 = 12 THEN avg(revenue) OVER w12 END AS revenue_mean_6h,
        lead(revenue, 1) OVER w AS revenue_target,
        CAST(lag(transactions, 2) OVER w AS DOUBLE) AS transactions_lag_1h,
        CAST(lag(transactions, 4) OVER w AS DOUBLE) AS transactions_lag_2h,
        CAST(lag(transactions, 48) OVER w AS DOUBLE) AS transactions_lag_24h,
        CASE WHEN count(transactions) OVER w6 = 6 THEN avg(transactions) OVER w6 END AS transactions_mean_3h,
        CASE WHEN count(transactions) OVER w12 = 12 THEN avg(transactions) OVER w12 END AS transactions_mean_6h,
        CAST(lead(transactions, 1) OVER w AS DOUBLE) AS transactions_target,
        lag(failure_rate, 2) OVER w AS failure_rate_lag_1h, lag(failure_rate, 4) OVER w AS failure_rate_lag_2h,
        lag(failure_rate, 48) OVER w AS failure_rate_lag_24h,
        CASE WHEN count(failure_rate) OVER w6 = 6 THEN avg(failure_rate) OVER w6 END AS failure_rate_mean_3h,
        CASE WHEN count(failure_rate) OVER w12 = 12 THEN avg(failure_rate) OVER w12 END AS failure_rate_mean_6h,
        lead(failure_rate, 1) OVER w AS failure_rate_target
    FROM series
    WINDOW w AS (ORDER BY slot),
           w6 AS (ORDER BY slot ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
           w12 AS (ORDER BY slot ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
    QUALIFY revenue_lag_24h IS NOT NULL AND revenue_target IS NOT NULL
),
split AS (
    SELECT f.*,
           CASE WHEN EXISTS (SELECT 1 FROM incident_ranges i WHERE f.slot BETWEEN i.start_ts AND i.end_ts)
                    THEN 'validation_retrospective'
                WHEN f.slot <= TIMESTAMP '2026-07-25 23:59:59' THEN 'calibration'
                ELSE 'test_aveugle' END AS period
    FROM features f
),
standin AS (
    SELECT slot, period,
           revenue_target AS revenue_actual,
           round_even(revenue_mean_3h * 100, 0) / 100 AS revenue_forecast,
           round_even((revenue_target - round_even(revenue_mean_3h * 100, 0) / 100) * 100, 0) / 100 AS revenue_residual,
           transactions_target AS transactions_actual,
           round_even(transactions_mean_3h * 100, 0) / 100 AS transactions_forecast,
           round_even((transactions_target - round_even(transactions_mean_3h * 100, 0) / 100) * 100, 0) / 100 AS transactions_residual,
           failure_rate_target AS failure_rate_actual,
           round_even(failure_rate_mean_3h * 100, 0) / 100 AS failure_rate_forecast,
           round_even((failure_rate_target - round_even(failure_rate_mean_3h * 100, 0) / 100) * 100, 0) / 100 AS failure_rate_residual,
           revenue_lag_1h
    FROM split
),
deviation AS (
    SELECT *, CASE WHEN revenue_forecast > 1
                   THEN round_even(100 * revenue_residual / revenue_forecast * 10, 0) / 10
                   ELSE 0.0 END AS revenue_deviation_pct
    FROM standin
),
slot_causes AS (
    SELECT s.slot,
           coalesce(f.failures_in_slot, 0) AS failures_in_slot,
           coalesce(f.dominant_cause, 'aucun echec identifie sur ce creneau') AS dominant_cause,
           coalesce(round_even(100.0 * f.top_n / f.failures_in_slot * 10, 0) / 10, 0.0) AS dominant_cause_share_pct
    FROM (SELECT DISTINCT slot FROM clean WHERE ts IS NOT NULL) s
    LEFT JOIN (
        SELECT slot, sum(n) AS failures_in_slot,
               arg_min(error_description, (-n, error_description)) AS dominant_cause,
               max(n) AS top_n
        FROM (SELECT slot, error_description, count(*) AS n FROM clean
              WHERE ts IS NOT NULL AND event_type = 'transaction_failed' GROUP BY ALL)
        GROUP BY slot
    ) f ON f.slot = s.slot
),
impact AS (
    SELECT slot, count(*) AS impacted_subscribers, count(*) FILTER (WHERE n >= 2) AS retrying_subscribers
    FROM (SELECT slot, subscriber, count(*) AS n FROM clean
          WHERE ts IS NOT NULL AND event_type = 'transaction_failed' GROUP BY ALL)
    GROUP BY slot
),
od AS (
    SELECT date, offer AS offer_code, max(offer_name) AS offer_name, count(*) AS attempts,
           count(*) FILTER (WHERE event_type = 'transaction_success') AS successes,
           count(*) FILTER (WHERE event_type = 'transaction_failed') AS failures,
           round_even(count(*) FILTER (WHERE event_type = 'transaction_success') * 1.0 / count(*) * 10000, 0) / 10000 AS success_rate,
           round_even(coalesce(sum(price) FILTER (WHERE event_type = 'transaction_success'), 0) * 100, 0) / 100 AS revenue
    FROM clean
    WHERE date IS NOT NULL AND event_type IN ('transaction_success', 'transaction_failed')
    GROUP BY date, offer
),
osum AS (
    SELECT offer_code, max(offer_name) AS offer_name,
           round_even(sum(revenue) * 100, 0) / 100 AS revenue_total,
           sum(attempts) AS attempts_total, sum(successes) AS successes_total, sum(failures) AS failures_total,
           count(DISTINCT date) AS days_present,
           round_even(sum(successes) * 1.0 / sum(attempts) * 10000, 0) / 10000 AS success_rate,
           sum(attempts) >= 1000 AND count(DISTINCT date) >= 10 AS reliable
    FROM od WHERE offer_code <> '' GROUP BY offer_code
),
otr_rows AS (
    SELECT *, row_number() OVER (PARTITION BY offer_code ORDER BY date) AS rn,
           count(*) OVER (PARTITION BY offer_code) AS n
    FROM od d
    WHERE offer_code <> '' AND NOT EXISTS (
        SELECT 1 FROM incident_ranges i WHERE d.date BETWEEN CAST(i.start_ts AS DATE) AND CAST(i.end_ts AS DATE))
),
otr_ends AS (
    SELECT offer_code, count(*) AS days_present, sum(attempts) AS volume_total,
           avg(revenue) FILTER (WHERE rn <= CASE WHEN n >= 10 THEN 5 ELSE n // 2 END) AS rs,
           avg(revenue) FILTER (WHERE rn > CASE WHEN n >= 10 THEN n - 5 ELSE n // 2 END) AS re
    FROM otr_rows GROUP BY offer_code
),
otrend AS (
    SELECT offer_code, days_present >= 10 AND volume_total >= 1000 AS reliable,
           round_even((CASE WHEN days_present <= 1 THEN NULL WHEN rs = 0 THEN 0.0 ELSE (re - rs) / rs END) * 100 * 10, 0) / 10
               AS revenue_change_pct,
           CASE WHEN NOT (days_present >= 10 AND volume_total >= 1000) THEN 'non_evaluable'
                WHEN (re - rs) / nullif(rs, 0) > 0.10 THEN 'hausse'
                WHEN (re - rs) / nullif(rs, 0) < -0.10 THEN 'baisse' ELSE 'stable' END AS revenue_trend
    FROM otr_ends
),
oidx_base AS (
    SELECT s.*, t.revenue_change_pct, t.reliable AS reliable_trend
    FROM osum s JOIN otrend t USING (offer_code)
    WHERE s.reliable AND t.reliable
),
oidx AS (
    SELECT *,
           (rank() OVER (ORDER BY revenue_total) + (count(*) OVER (PARTITION BY revenue_total) - 1) / 2.0) / count(*) OVER () AS rank_revenue,
           (rank() OVER (ORDER BY success_rate) + (count(*) OVER (PARTITION BY success_rate) - 1) / 2.0) / count(*) OVER () AS rank_success,
           (rank() OVER (ORDER BY attempts_total) + (count(*) OVER (PARTITION BY attempts_total) - 1) / 2.0) / count(*) OVER () AS rank_volume,
           (rank() OVER (ORDER BY revenue_change_pct) + (count(*) OVER (PARTITION BY revenue_change_pct) - 1) / 2.0) / count(*) OVER () AS rank_trend
    FROM oidx_base
),
-- Pseudonyms under the demonstration key, used when the session sets no key:
-- HMAC-SHA256 built from the key padded to 64 bytes and XOR-ed with 0x36 and 0x5C.
pads AS (
    SELECT from_hex(string_agg(lpad(to_hex(xor(coalesce(ascii(nullif(substr(k, i, 1), '')), 0), 54)), 2, '0'), '' ORDER BY i)) AS ipad,
           from_hex(string_agg(lpad(to_hex(xor(coalesce(ascii(nullif(substr(k, i, 1), '')), 0), 92)), 2, '0'), '' ORDER BY i)) AS opad
    FROM (SELECT 'cdrlens-demonstration-key' AS k), range(1, 65) r(i)
),
clean_hashed AS (
    SELECT c.* REPLACE (
        CASE WHEN c.subscriber = '' THEN '' ELSE lower(sha256(p.opad || unhex(sha256(p.ipad || encode(c.subscriber))))) END
        AS subscriber)
    FROM clean c, pads p
)
