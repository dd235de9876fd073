SELECT load_date, count(*) AS load_count, count(market_index) AS value_count, avg(market_index) AS market_index_mean
FROM {usable_history}
GROUP BY load_date
