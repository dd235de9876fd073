WITH cells AS (
    SELECT 'load_history' AS dataset, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM load_history) ON COLUMNS(*))
    UNION ALL SELECT 'loads_to_score', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM loads_to_score) ON COLUMNS(*))
    UNION ALL SELECT 'prediction_template', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM prediction_template) ON COLUMNS(*))
    UNION ALL SELECT 'scenario_inputs', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM scenario_inputs) ON COLUMNS(*))
)
SELECT dataset, name AS column_name,
    count(*) FILTER (value[2] IS NULL OR (value[1] = 'DOUBLE' AND value[2] LIKE '%nan')) AS missing_count,
    100 * missing_count / count(*) AS missing_percent,
    CASE any_value(value[1]) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(any_value(value[1])) END AS data_type
FROM cells
WHERE name <> 'row_no'
GROUP BY dataset, name
