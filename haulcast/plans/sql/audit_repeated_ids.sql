WITH contents AS (
    SELECT dataset, load_id, row_no,
        [if(isnan(x), NULL, x + 0)::VARCHAR FOR x IN [pickup_lat, pickup_lon, delivery_lat, delivery_lon, distance,
            weight, market_index, quote_signal, posted_rate]] AS numbers,
        [pickup, delivery] || numbers[1:5] || [equipment, numbers[6], load_date] || numbers[7:9] AS content
    FROM {all_loads}
    WHERE load_id IS NOT NULL
), repeated AS (
    SELECT dataset, load_id, count(*) AS row_count, min(row_no) AS first_row_no, list(DISTINCT content) AS versions,
        ['pickup', 'delivery', 'pickup_lat', 'pickup_lon', 'delivery_lat', 'delivery_lon', 'distance', 'equipment',
            'weight', 'load_date', 'market_index', 'quote_signal', 'posted_rate'] AS names
    FROM contents
    GROUP BY dataset, load_id
    HAVING count(*) > 1
)
SELECT dataset, load_id, row_count, first_row_no, len(versions) AS version_count,
    coalesce(array_to_string(
        [names[i] FOR i IN range(1, 14) IF list_unique([[version[i]] FOR version IN versions]) > 1], ','
    ), '') AS conflicting_columns
FROM repeated
