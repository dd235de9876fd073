WITH loads AS (FROM {usable_history}),
training AS (FROM loads WHERE split_name = 'training'),
by_equipment AS (SELECT equipment, median(rate_per_mile) AS usual FROM training GROUP BY equipment)
SELECT row_no, posted_rate AS actual_rate,
    greatest((SELECT median(posted_rate) FROM training), 1) AS global_median,
    greatest(distance * (SELECT median(rate_per_mile) FROM training), 1) AS global_rate_per_mile,
    greatest(distance * coalesce(usual, (SELECT median(rate_per_mile) FROM training)), 1) AS equipment_rate_per_mile
FROM loads LEFT JOIN by_equipment USING (equipment)
WHERE split_name = 'holdout'
