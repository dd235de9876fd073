SELECT row_no, load_id, if(rate_per_mile > 5, 'high', 'low') AS direction, rate_per_mile,
    count(*) OVER lane AS lane_loads, median(rate_per_mile) OVER lane AS lane_median,
    rate_per_mile / lane_median AS times_median
FROM {usable_history}
WINDOW lane AS (PARTITION BY pickup, delivery)
QUALIFY rate_per_mile NOT BETWEEN 1 AND 5
