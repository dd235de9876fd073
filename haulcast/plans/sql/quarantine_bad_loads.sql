SELECT * FROM (
    SELECT dataset, row_no, load_id,
        NOT coalesce(regexp_full_match(load_date, '\d{4}-\d{2}-\d{2}') AND load_date >= '0001'
            AND try_cast(load_date AS DATE) IS NOT NULL, false) AS bad_date,
        NOT coalesce(isfinite(distance) AND distance > 0, false) AS bad_distance,
        dataset = 'load_history' AND NOT coalesce(isfinite(posted_rate) AND posted_rate > 0, false) AS bad_rate
    FROM {all_loads}
)
WHERE bad_date OR bad_distance OR bad_rate
