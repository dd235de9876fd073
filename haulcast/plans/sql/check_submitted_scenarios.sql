WITH requests AS (SELECT DISTINCT ON (scenario_id) * FROM scenario_inputs ORDER BY scenario_id, row_no),
typed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(x AS DOUBLE))
            THEN try_cast(x AS DOUBLE) END FOR x IN [distance, weight, predicted_rate]] AS numbers,
        CASE WHEN regexp_full_match(load_date, '\d{4}-\d{2}-\d{2}') AND load_date >= '0001'
            THEN try_cast(load_date AS DATE) END AS load_day
    FROM submitted_scenarios
), counts AS (
    SELECT scenario_id, count(r.row_no) > 0 AS requested, count(s.row_no) AS row_count,
        count(s.row_no) - count(load_day) AS invalid_dates,
        count(load_day) - count(DISTINCT load_day) AS duplicate_dates,
        31 - count(DISTINCT load_day) FILTER (load_day BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS missing_days,
        count(*) FILTER (list_count(numbers) < 3) AS invalid_numbers,
        count(*) FILTER (numbers[3] <= 0) AS non_positive_rates,
        count(s.row_no + r.row_no) FILTER (
            s.pickup IS DISTINCT FROM r.pickup OR s.delivery IS DISTINCT FROM r.delivery
            OR s.equipment IS DISTINCT FROM r.equipment
            OR abs(numbers[1] - r.distance) > 1e-8 + 1e-5 * abs(r.distance)
            OR abs(numbers[2] - r.weight) > 1e-8 + 1e-5 * abs(r.weight)
        ) AS changed_rows
    FROM typed s FULL JOIN requests r USING (scenario_id)
    GROUP BY scenario_id
)
SELECT *, requested AND row_count = 31 AND greatest(
    invalid_dates, duplicate_dates, missing_days, invalid_numbers, non_positive_rates, changed_rows) = 0 AS passed
FROM counts
