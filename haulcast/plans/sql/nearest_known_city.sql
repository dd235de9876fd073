WITH points AS (FROM {first_city_points}),
known AS (FROM points WHERE dataset = 'load_history'),
unseen AS (FROM points ANTI JOIN known USING (city))
SELECT city,
    (SELECT count(*) FROM loads_to_score WHERE pickup = city OR delivery = city) AS load_count,
    nearest_city, miles
FROM unseen u LEFT JOIN LATERAL (
    SELECT k.city AS nearest_city,
        2 * 3958.7613 * asin(sqrt(least(1, greatest(0,
            sin(radians(k.lat - u.lat) / 2) ^ 2
            + cos(radians(u.lat)) * cos(radians(k.lat)) * sin(radians(k.lon - u.lon) / 2) ^ 2
        )))) AS miles
    FROM known k
    WHERE k.lat + k.lon + u.lat + u.lon IS NOT NULL
    ORDER BY miles, nearest_city
    LIMIT 1
) ON true
