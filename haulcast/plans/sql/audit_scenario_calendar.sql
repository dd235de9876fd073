WITH scenarios AS (
    SELECT scenario_id, count(*) AS row_count,
        list_distinct(list(CASE WHEN regexp_full_match(load_date, '\d{4}-\d{2}-\d{2}') AND load_date >= '0001'
            THEN try_cast(load_date AS DATE) END)) AS days
    FROM scenario_inputs
    GROUP BY scenario_id
), gaps AS (
    SELECT *, [d FOR d IN [DATE '2025-12-01' + n::INT FOR n IN range(31)] IF NOT list_contains(days, d)] AS absent
    FROM scenarios
)
SELECT scenario_id, row_count, len(days) AS distinct_dates, list_min(days) AS first_date, list_max(days) AS last_date,
    len(absent) AS missing_days, list_min(absent) AS first_missing_day
FROM gaps
