-- The great-circle length of every load with four finite coordinates.
SELECT dataset, row_no,
    2 * 3958.7613 * asin(sqrt(least(1, greatest(0,
        sin(radians(delivery_lat - pickup_lat) / 2) ^ 2
        + cos(radians(pickup_lat)) * cos(radians(delivery_lat)) * sin(radians(delivery_lon - pickup_lon) / 2) ^ 2
    )))) AS haversine_distance
FROM {all_loads}
WHERE isfinite(pickup_lat) AND isfinite(pickup_lon) AND isfinite(delivery_lat) AND isfinite(delivery_lon)
