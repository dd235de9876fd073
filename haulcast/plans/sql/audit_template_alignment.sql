WITH scoring AS (SELECT load_id, row_number() OVER (ORDER BY row_no) AS place FROM loads_to_score),
template AS (SELECT load_id, row_number() OVER (ORDER BY row_no) AS place FROM prediction_template),
counts AS (
    SELECT (SELECT count(*) FROM scoring) AS scoring_rows,
        (SELECT count(*) FROM template) AS template_rows,
        (SELECT count(*) FROM (SELECT load_id FROM scoring EXCEPT SELECT load_id FROM template)) AS only_in_scoring,
        (SELECT count(*) FROM (SELECT load_id FROM template EXCEPT SELECT load_id FROM scoring)) AS only_in_template,
        (SELECT count(*) FROM scoring s JOIN template t USING (place) WHERE s.load_id IS DISTINCT FROM t.load_id)
            AS positions_differing
)
SELECT *, scoring_rows = template_rows AS same_row_count,
    only_in_scoring = 0 AND only_in_template = 0 AS same_ids,
    scoring_rows = template_rows AND positions_differing = 0 AS same_order
FROM counts
