SELECT try_cast(latest.load_date AS DATE) AS load_date, count(*) AS load_count, count(market_index) AS value_count,
    avg(market_index) AS market_index_mean
FROM {stream_latest_loads} latest
WHERE regexp_full_match(latest.load_date, '\d{4}-\d{2}-\d{2}') AND latest.load_date >= '0001'
    AND try_cast(latest.load_date AS DATE) IS NOT NULL
GROUP BY ALL
