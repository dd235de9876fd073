WITH texts AS (
    SELECT dataset, column_name, column_value, row_no
    FROM {all_loads} UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (load_id, pickup, delivery, equipment))
    UNION ALL
    SELECT 'prediction_template', 'load_id', load_id, row_no FROM prediction_template
    UNION ALL
    SELECT 'scenario_inputs', column_name, column_value, row_no
    FROM scenario_inputs UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (pickup, delivery, equipment))
)
SELECT dataset, column_name,
    (row_number() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC, min(row_no)))::INT AS place,
    column_value, count(*) AS row_count
FROM texts
GROUP BY dataset, column_name, column_value
QUALIFY place <= 100
