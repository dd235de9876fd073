-- The rows that can be trained on, with typed dates, finite numbers and their period.
SELECT row_no, load_id, pickup, delivery, equipment, load_day AS load_date, distance, posted_rate,
    CASE WHEN isfinite(pickup_lat) THEN pickup_lat END AS pickup_lat,
    CASE WHEN isfinite(pickup_lon) THEN pickup_lon END AS pickup_lon,
    CASE WHEN isfinite(delivery_lat) THEN delivery_lat END AS delivery_lat,
    CASE WHEN isfinite(delivery_lon) THEN delivery_lon END AS delivery_lon,
    CASE WHEN isfinite(weight) THEN weight END AS weight,
    CASE WHEN isfinite(market_index) THEN market_index END AS market_index,
    CASE WHEN isfinite(quote_signal) THEN quote_signal END AS quote_signal,
    posted_rate / distance AS rate_per_mile,
    CASE WHEN load_day < DATE '2025-09-01' THEN 'training'
        WHEN load_day < DATE '2025-11-01' THEN 'holdout' ELSE 'later' END AS split_name
FROM {dated_history}
WHERE usable
