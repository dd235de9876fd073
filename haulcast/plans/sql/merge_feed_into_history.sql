WITH versions AS (
    SELECT *, 1 AS source FROM load_history
    UNION ALL BY NAME
    SELECT *, 2 AS source FROM load_feed WHERE isfinite(posted_rate)
)
SELECT DISTINCT ON (load_id) load_id,
    CASE WHEN source = 1 THEN 'kept' WHEN load_id IN (SELECT load_id FROM load_history) THEN 'updated'
        ELSE 'inserted' END AS outcome,
    event_id, pickup, delivery,
    if(isfinite(COLUMNS('_lat$|_lon$|^distance$')), COLUMNS('_lat$|_lon$|^distance$'), NULL),
    equipment, if(isfinite(weight), weight, NULL) AS weight, load_date,
    if(isfinite(COLUMNS('_index$|_signal$|_rate$')), COLUMNS('_index$|_signal$|_rate$'), NULL)
FROM versions
WHERE load_id IS NOT NULL
ORDER BY load_id, source DESC, changed_at DESC, event_id DESC, row_no DESC
