-- Both load tables, told apart by dataset.
SELECT 'load_history' AS dataset, * FROM load_history
UNION ALL BY NAME
SELECT 'loads_to_score' AS dataset, * FROM loads_to_score
