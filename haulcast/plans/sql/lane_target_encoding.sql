SELECT row_no, count(*) OVER lane_past AS lane_loads, avg(rate_per_mile) OVER past AS prior_mean,
    (coalesce(sum(rate_per_mile) OVER lane_past, 0) + 20 * prior_mean) / (lane_loads + 20) AS encoded_rate
FROM {usable_history}
WINDOW past AS (ORDER BY load_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    lane_past AS (
        PARTITION BY pickup, delivery ORDER BY load_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
