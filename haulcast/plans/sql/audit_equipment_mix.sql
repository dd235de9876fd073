SELECT equipment,
    count(*) FILTER (dataset = 'load_history') AS history_rows,
    count(*) FILTER (dataset = 'loads_to_score') AS scoring_rows,
    count(*) FILTER (dataset = 'scenario_inputs') AS scenario_rows
FROM (SELECT dataset, equipment FROM {all_loads} UNION ALL SELECT 'scenario_inputs', equipment FROM scenario_inputs)
GROUP BY equipment
