WITH shares AS (
    SELECT *,
        sum(in_history) OVER upto / nullif(sum(in_history) OVER whole, 0) AS history_share,
        sum(1 - in_history) OVER upto / nullif(sum(1 - in_history) OVER whole, 0) AS scoring_share
    FROM (SELECT *, (dataset = 'load_history')::INT AS in_history FROM {load_numbers})
    WHERE column_name <> 'posted_rate'
    WINDOW whole AS (PARTITION BY column_name), upto AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name,
    count(*) FILTER (dataset = 'load_history') AS history_count,
    count(*) FILTER (dataset = 'loads_to_score') AS scoring_count,
    avg(x) FILTER (dataset = 'load_history') AS history_mean,
    avg(x) FILTER (dataset = 'loads_to_score') AS scoring_mean,
    max(abs(history_share - scoring_share)) AS ks_distance
FROM shares
GROUP BY column_name
