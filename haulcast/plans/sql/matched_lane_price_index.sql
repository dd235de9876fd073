WITH lanes AS (
    SELECT pickup, delivery, equipment, left(CAST(load_date AS VARCHAR), 7) AS load_month, count(*) AS loads,
        median(rate_per_mile) AS rate
    FROM {usable_history}
    WHERE pickup IS NOT NULL AND delivery IS NOT NULL AND equipment IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY load_month) AS month_no FROM lanes
), months AS (
    SELECT now.load_month, CAST(sum(now.loads) AS BIGINT) AS load_count, count(earlier.loads) AS matched_lanes,
        exp(sum((now.loads + earlier.loads) * ln(now.rate / earlier.rate)) / sum(now.loads + earlier.loads)) AS price_ratio
    FROM numbered now LEFT JOIN numbered earlier
        ON now.pickup = earlier.pickup AND now.delivery = earlier.delivery AND now.equipment = earlier.equipment
        AND now.month_no = earlier.month_no + 1
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(price_ratio, 1)) OVER (ORDER BY load_month) AS price_index FROM months
