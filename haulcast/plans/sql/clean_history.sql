WITH filled AS (
    SELECT weight, market_index,
        coalesce(weight, median(weight) OVER ()) AS filled_weight,
        coalesce(market_index, avg(market_index) OVER (PARTITION BY load_date), median(market_index) OVER ())
            AS filled_market_index
    FROM {usable_history}
)
SELECT 'missing_weight' AS issue, count(*) - count(weight) AS original_count,
    count(*) - count(filled_weight) AS cleaned_count, median(weight) AS column_median,
    avg(filled_weight) AS cleaned_mean, 'flagged; set to the median' AS treatment
FROM filled
UNION ALL
SELECT 'negative_weight', count(*) FILTER (weight < 0), count(*) FILTER (weight < 0), median(weight),
    avg(filled_weight), 'flagged; left as it is'
FROM filled
UNION ALL
SELECT 'missing_market_index', count(*) - count(market_index), count(*) - count(filled_market_index),
    median(market_index), avg(filled_market_index), 'flagged; set to the mean of its day, or else to the median'
FROM filled
