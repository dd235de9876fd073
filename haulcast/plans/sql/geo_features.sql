SELECT row_no, delivery_lat - pickup_lat AS latitude_difference, delivery_lon - pickup_lon AS longitude_difference,
    abs(latitude_difference) AS latitude_difference_abs, abs(longitude_difference) AS longitude_difference_abs,
    haversine_distance,
    distance / nullif(haversine_distance, 0) AS distance_haversine_ratio,
    distance - haversine_distance AS distance_haversine_difference
FROM {usable_history} LEFT JOIN (FROM {straight_lines} WHERE dataset = 'load_history') USING (row_no)
WHERE split_name <> 'later'
