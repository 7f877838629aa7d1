SELECT offer_code, offer_name, revenue_total, attempts_total, successes_total, failures_total, days_present,
       success_rate, reliable, revenue_change_pct, reliable_trend, rank_revenue, rank_success, rank_volume, rank_trend,
       100 * (0.35 * rank_revenue + 0.30 * rank_success + 0.20 * rank_volume + 0.15 * rank_trend) AS performance_index
FROM oidx
