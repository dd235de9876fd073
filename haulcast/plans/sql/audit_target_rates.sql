SELECT count(*) AS rate_count, min(rate) AS rate_min, median(rate) AS rate_median, avg(rate) AS rate_mean,
    max(rate) AS rate_max,
    count(*) FILTER (rate < 0) AS rates_negative, count(*) FILTER (rate = 0) AS rates_zero,
    count(*) FILTER (rate > 5000) AS rates_over_5000, count(*) FILTER (rate < 1000) AS rates_under_1000,
    min(per_mile) AS per_mile_min, median(per_mile) AS per_mile_median, avg(per_mile) AS per_mile_mean,
    max(per_mile) AS per_mile_max,
    count(*) FILTER (per_mile > 5) AS per_mile_over_5, count(*) FILTER (per_mile < 1) AS per_mile_under_1
FROM (
    SELECT posted_rate AS rate, if(isfinite(distance) AND distance > 0, posted_rate / distance, NULL) AS per_mile
    FROM load_history
    WHERE isfinite(posted_rate)
)
