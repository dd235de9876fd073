FROM (
    SELECT count(*)::DOUBLE AS train_rows, (SELECT count(*)::DOUBLE FROM loads_to_score) AS validation_rows,
        avg(posted_rate) AS target_mean, median(posted_rate) AS target_median, stddev_samp(posted_rate) AS target_std,
        min(posted_rate) AS target_min, max(posted_rate) AS target_max,
        avg(rate_per_mile) AS rate_per_mile_mean, median(rate_per_mile) AS rate_per_mile_median,
        min(rate_per_mile) AS rate_per_mile_min, max(rate_per_mile) AS rate_per_mile_max,
        avg(distance) AS distance_mean, median(distance) AS distance_median,
        avg(weight) AS weight_mean, median(weight) AS weight_median,
        avg(market_index) AS market_index_mean, avg(quote_signal) AS quote_signal_mean
    FROM {usable_history}
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
