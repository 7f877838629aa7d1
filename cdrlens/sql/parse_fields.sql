SELECT ts, service_class, subscriber, offer, price, result_code, msg, short_code, parameters FROM typed
