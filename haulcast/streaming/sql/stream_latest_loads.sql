SELECT DISTINCT ON (load_id) load_id, event_id,
    count(DISTINCT event_id) OVER (PARTITION BY load_id) AS version_count, pickup, delivery,
    if(isfinite(COLUMNS('_lat$|_lon$|^distance$')), COLUMNS('_lat$|_lon$|^distance$'), NULL),
    equipment, if(isfinite(weight), weight, NULL) AS weight, load_date,
    if(isfinite(COLUMNS('_index$|_signal$|_rate$')), COLUMNS('_index$|_signal$|_rate$'), NULL)
FROM load_feed
WHERE load_id IS NOT NULL
ORDER BY load_id, changed_at DESC, event_id DESC
