WITH inputs AS (
    SELECT *, if(dataset = 'load_history', 14, 13) AS width FROM {all_loads}
    UNION ALL BY NAME SELECT 'prediction_template' AS dataset, *, 2 AS width FROM prediction_template
    UNION ALL BY NAME SELECT 'scenario_inputs' AS dataset, *, 8 AS width FROM scenario_inputs
), normalised AS (
    SELECT dataset, width, load_id,
        CASE WHEN regexp_full_match(load_date, '\d{4}-\d{2}-\d{2}') AND load_date >= '0001'
            THEN try_cast(load_date AS DATE) END AS load_day,
        (load_id, scenario_id, pickup, delivery, equipment, load_day, [
            if(isnan(x), NULL, x + 0) FOR x IN [pickup_lat, pickup_lon, delivery_lat, delivery_lon, distance,
                weight, market_index, quote_signal, posted_rate, predicted_rate]
        ]) AS content
    FROM inputs
)
SELECT dataset, count(*) AS row_count, width AS column_count,
    count(*) - count(DISTINCT content) AS duplicate_rows,
    if(dataset = 'scenario_inputs', NULL, count(DISTINCT load_id)) AS distinct_ids,
    if(dataset = 'scenario_inputs', NULL, count(*) - count(load_id)) AS missing_ids,
    if(dataset = 'scenario_inputs', NULL, count(*) - count(DISTINCT [load_id])) AS duplicate_ids,
    min(load_day) AS first_date, max(load_day) AS last_date,
    if(dataset = 'prediction_template', NULL, count(*) - count(load_day)) AS invalid_dates
FROM normalised
GROUP BY dataset, width
