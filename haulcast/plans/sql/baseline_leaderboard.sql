SELECT model, count(*) AS holdout_rows, avg(abs(actual_rate - price)) AS mae,
    sqrt(avg((actual_rate - price) ^ 2)) AS rmse,
    1 - avg((actual_rate - price) ^ 2) / nullif(var_pop(actual_rate), 0) AS r2,
    (row_number() OVER (ORDER BY avg(abs(actual_rate - price)), model))::INT AS place
FROM {baseline_predictions}
UNPIVOT (price FOR model IN (global_median, global_rate_per_mile, equipment_rate_per_mile))
GROUP BY model
