WITH numbered AS (
    SELECT row_no, row_number() OVER (ORDER BY row_no) AS row_position,
        printf('TE-%06d', row_position) AS expected_id, load_id
    FROM loads_to_score
)
SELECT *, EXISTS (FROM loads_to_score other WHERE other.load_id = expected_id) AS found_elsewhere
FROM numbered
WHERE load_id IS DISTINCT FROM expected_id
