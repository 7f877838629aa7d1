SELECT slot, hour_of_day, weekday, is_weekend, events, consultations, transactions, successes, failures,
       failure_rate, revenue
FROM series
