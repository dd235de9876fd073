SELECT side, city,
    count(*) FILTER (dataset = 'load_history') AS history_rows,
    count(*) FILTER (dataset = 'loads_to_score') AS scoring_rows,
    history_rows = 0 AS unseen
FROM {all_loads} UNPIVOT (city FOR side IN (pickup, delivery))
GROUP BY side, city
