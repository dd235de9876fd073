WITH training AS (FROM {usable_history} WHERE split_name = 'training')
SELECT load_date, avg(market_index) AS market_index_mean,
    (SELECT median(weight) FROM training) AS weight_median,
    (SELECT median(market_index) FROM training) AS market_index_median
FROM training
WHERE market_index IS NOT NULL
GROUP BY load_date
