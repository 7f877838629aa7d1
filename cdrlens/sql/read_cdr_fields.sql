SELECT source_file, line_no, "timestamp", service_class, subscriber, offer, price, result_code,
       msg, short_code, parameters
FROM fields
