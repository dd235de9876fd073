WITH filled AS (
    SELECT *,
        coalesce(weight, median(weight) FILTER (split_name = 'training') OVER ()) AS filled_weight,
        coalesce(market_index,
            avg(market_index) FILTER (split_name = 'training') OVER (PARTITION BY load_date),
            median(market_index) FILTER (split_name = 'training') OVER ()) AS filled_market_index
    FROM {usable_history}
    WHERE split_name <> 'later'
)
SELECT row_no, split_name, f.weight AS weight_raw, filled_weight AS weight, abs(filled_weight) AS weight_absolute,
    filled_market_index AS market_index,
    (distance <= 0)::INT AS distance_invalid,
    (f.weight IS NULL)::INT AS weight_missing,
    if(f.weight < 0, 1, 0) AS weight_negative,
    if(f.weight >= 47500, 1, 0) AS weight_at_positive_cap,
    if(f.weight <= -47500, 1, 0) AS weight_at_negative_cap,
    (f.market_index IS NULL)::INT AS market_index_missing
FROM filled f
