SELECT dataset, row_no, load_id, distance, haversine_distance, distance / haversine_distance AS distance_haversine_ratio
FROM {all_loads} JOIN {straight_lines} USING (dataset, row_no)
WHERE distance > 0 AND distance < haversine_distance
