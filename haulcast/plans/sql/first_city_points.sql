-- Each load table's cities, with the point of their first row as a pickup or else as a delivery.
SELECT DISTINCT ON (dataset, city) dataset, city, side, row_no AS source_row_no,
    if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon
FROM (
    SELECT dataset, row_no, 'pickup' AS side, pickup AS city, pickup_lat AS lat, pickup_lon AS lon FROM {all_loads}
    UNION ALL
    SELECT dataset, row_no, 'delivery', delivery, delivery_lat, delivery_lon FROM {all_loads}
)
WHERE city IS NOT NULL
ORDER BY dataset, city, side DESC, row_no
