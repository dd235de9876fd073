-- Every finite number of both load tables, one per row.
SELECT dataset, column_name, x
FROM {all_loads}
UNPIVOT (x FOR column_name IN (
    pickup_lat, pickup_lon, delivery_lat, delivery_lon, distance, weight, market_index, quote_signal, posted_rate))
WHERE isfinite(x)
