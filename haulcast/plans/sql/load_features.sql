SELECT row_no, (isodow(load_date) - 1)::INT AS day_of_week, day(load_date)::INT AS day_of_month,
    dayofyear(load_date)::INT AS day_of_year,
    ln(1 + distance) AS log_distance,
    ln(1 + greatest(cleaned.weight, 0)) AS log_weight,
    weight_absolute / distance AS weight_distance_ratio,
    cleaned.market_index * log_distance AS market_distance_interaction,
    weight_absolute * log_distance AS weight_distance_interaction
FROM {apply_cleaning} cleaned JOIN {usable_history} USING (row_no)
