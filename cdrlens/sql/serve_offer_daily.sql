SELECT date, offer_code, offer_name, attempts, successes, failures, success_rate, revenue FROM od
