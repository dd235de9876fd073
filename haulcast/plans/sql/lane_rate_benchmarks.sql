SELECT pickup, delivery, equipment, count(*) AS load_count, max(load_date) AS last_date,
    median(posted_rate) AS median_rate, quantile_cont(rate_per_mile, 0.25) AS per_mile_p25,
    quantile_cont(rate_per_mile, 0.5) AS per_mile_p50, quantile_cont(rate_per_mile, 0.75) AS per_mile_p75
FROM {usable_history}
WHERE pickup IS NOT NULL AND delivery IS NOT NULL AND equipment IS NOT NULL
GROUP BY ALL
