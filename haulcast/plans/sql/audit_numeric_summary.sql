WITH numbers AS (
    SELECT dataset, column_name, x
    FROM {all_loads}
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        pickup_lat, pickup_lon, delivery_lat, delivery_lon, distance, weight, market_index, quote_signal, posted_rate))
    WHERE (dataset, column_name) <> ('loads_to_score', 'posted_rate')
    UNION ALL SELECT 'prediction_template', 'predicted_rate', predicted_rate FROM prediction_template
    UNION ALL SELECT 'scenario_inputs', 'distance', distance FROM scenario_inputs
    UNION ALL SELECT 'scenario_inputs', 'weight', weight FROM scenario_inputs
    UNION ALL SELECT 'scenario_inputs', 'predicted_rate', predicted_rate FROM scenario_inputs
)
SELECT dataset, column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM (SELECT * REPLACE (if(isfinite(x), x, NULL) AS x) FROM numbers)
GROUP BY ALL
