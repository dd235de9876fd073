SELECT received_at::DATE AS received_date, sum(copies)::BIGINT AS deliveries, count(*) AS event_count,
    count(*) FILTER (received_at - changed_at > INTERVAL 1 HOUR) AS late_events,
    count(*) - count(try_cast(load_date AS DATE))
        FILTER (regexp_full_match(load_date, '\d{4}-\d{2}-\d{2}') AND load_date >= '0001') AS invalid_dates,
    count(*) - count(*) FILTER (isfinite(distance) AND distance > 0) AS bad_distances,
    count(*) - count(*) FILTER (isfinite(weight)) AS missing_weights,
    count(*) FILTER (isfinite(weight) AND weight < 0) AS negative_weights,
    count(*) - count(*) FILTER (isfinite(market_index)) AS missing_market_indexes,
    count(*) - count(*) FILTER (equipment IN ('Dry Van', 'Reefer', 'Flatbed')) AS unknown_equipment
FROM (SELECT DISTINCT ON (event_id) *, count(*) OVER (PARTITION BY event_id) AS copies FROM load_feed)
GROUP BY received_date
