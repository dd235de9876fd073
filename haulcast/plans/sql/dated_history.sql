-- The history with its real day, if any, and whether the row can be trained on.
SELECT *,
    CASE WHEN regexp_full_match(load_date, '\d{4}-\d{2}-\d{2}') AND load_date >= '0001'
        THEN try_cast(load_date AS DATE) END AS load_day,
    load_day IS NULL AS bad_date,
    NOT coalesce(isfinite(distance) AND distance > 0, false) AS bad_distance,
    NOT coalesce(isfinite(posted_rate) AND posted_rate > 0, false) AS bad_rate,
    NOT (bad_date OR bad_distance OR bad_rate) AS usable
FROM load_history
