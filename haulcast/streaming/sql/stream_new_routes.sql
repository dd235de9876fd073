SELECT pickup, delivery,
    NOT EXISTS (FROM load_history h WHERE h.pickup = f.pickup) AS new_pickup,
    NOT EXISTS (FROM load_history h WHERE h.delivery = f.delivery) AS new_delivery,
    count(DISTINCT event_id) AS event_count, first(event_id ORDER BY changed_at, event_id) AS first_event_id
FROM load_feed f ANTI JOIN load_history USING (pickup, delivery)
WHERE pickup IS NOT NULL AND delivery IS NOT NULL
GROUP BY f.pickup, f.delivery
