WITH training AS (
    SELECT COLUMNS(* EXCLUDE (row_no, split_name, posted_rate))::DOUBLE
    FROM {feature_matrix}
    WHERE split_name = 'training'
), features AS (
    SELECT unnest([*COLUMNS(*)]) AS feature, unnest(range(1, 44))::INT AS model_position
    FROM (SELECT alias(COLUMNS(*)) FROM training LIMIT 1)
), cells AS (
    FROM training UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
), fills AS (
    SELECT feature, coalesce(median(x), 0) AS fill_value FROM cells GROUP BY feature
)
SELECT feature, model_position, count(*) - count(x) AS missing_count, fill_value, avg(filled) AS mean_value,
    if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale_value
FROM (SELECT *, coalesce(x, fill_value) AS filled FROM cells JOIN fills USING (feature) JOIN features USING (feature))
GROUP BY feature, model_position, fill_value
