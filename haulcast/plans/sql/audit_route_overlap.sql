SELECT (SELECT count(DISTINCT [pickup, delivery]) FROM load_history) AS history_routes,
    count(DISTINCT [pickup, delivery]) AS scoring_routes,
    count(*) AS scoring_rows,
    count(*) FILTER (known) AS known_rows,
    100 * known_rows / nullif(scoring_rows, 0) AS known_percent
FROM (
    SELECT *, EXISTS (
        FROM load_history h WHERE h.pickup IS NOT DISTINCT FROM s.pickup AND h.delivery IS NOT DISTINCT FROM s.delivery
    ) AS known
    FROM loads_to_score s
)
