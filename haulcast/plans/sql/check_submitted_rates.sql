WITH expected AS (SELECT DISTINCT load_id AS expected_id FROM loads_to_score WHERE load_id IS NOT NULL),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(predicted_rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(predicted_rate AS DOUBLE) END AS rate
    FROM submitted_rates LEFT JOIN expected ON load_id = expected_id
), counts AS (
    SELECT submitter, count(*) AS row_count, (SELECT count(*) FROM expected) AS expected_rows,
        count(*) - count(load_id) AS null_ids,
        count(load_id) - count(DISTINCT load_id) AS duplicate_ids,
        (SELECT count(*) FROM expected) - count(DISTINCT expected_id) AS missing_ids,
        count(DISTINCT load_id) FILTER (expected_id IS NULL) AS extra_ids,
        count(*) FILTER (rate IS NULL OR NOT isfinite(rate)) AS invalid_rates,
        count(*) FILTER (isfinite(rate) AND rate <= 0) AS non_positive_rates
    FROM typed
    GROUP BY submitter
)
SELECT *, row_count = expected_rows
    AND greatest(null_ids, duplicate_ids, missing_ids, extra_ids, invalid_rates, non_positive_rates) = 0 AS passed
FROM counts
