SELECT row_no, cleaned.split_name, posted_rate, pickup_lat, pickup_lon, delivery_lat, delivery_lon, distance,
    cleaned.weight, cleaned.market_index, quote_signal, distance_invalid, weight_missing, weight_negative,
    weight_at_positive_cap, weight_at_negative_cap, weight_raw, weight_absolute, market_index_missing,
    day_of_week, day_of_month, day_of_year, log_distance, log_weight, weight_distance_ratio,
    geo.* EXCLUDE (row_no), market_distance_interaction, weight_distance_interaction, trailer.* EXCLUDE (row_no)
FROM {apply_cleaning} cleaned
JOIN {usable_history} USING (row_no)
JOIN {load_features} USING (row_no)
JOIN {geo_features} geo USING (row_no)
JOIN {equipment_features} trailer USING (row_no)
