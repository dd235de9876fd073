SELECT split_name, count(row_no) AS row_count, min(load_date) AS first_date, max(load_date) AS last_date
FROM (VALUES ('training'), ('holdout'), ('later')) splits (split_name) LEFT JOIN {usable_history} USING (split_name)
GROUP BY split_name
UNION ALL
SELECT 'rejected', count(*), NULL, NULL FROM {dated_history} WHERE NOT usable
