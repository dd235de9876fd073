SELECT dataset,
    count(*) FILTER (isfinite(weight) AND weight < 0) AS negative_weights,
    count(*) FILTER (weight = 0) AS zero_weights,
    max(weight) FILTER (isfinite(weight)) AS max_weight,
    count(*) FILTER (isfinite(distance) AND distance <= 0) AS non_positive_distances
FROM {all_loads}
GROUP BY dataset
