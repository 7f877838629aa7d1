SELECT result_code_text, msg, any_value(result_code) AS result_code,
       any_value(error_description) AS error_description, count(*) AS n_failures
FROM clean
WHERE event_type = 'transaction_failed'
GROUP BY result_code_text, msg
