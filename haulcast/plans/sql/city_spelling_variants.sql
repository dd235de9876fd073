SELECT city, count(*) AS mentions,
    first_value(city) OVER alike AS usual_spelling, first_value(count(*)) OVER alike AS usual_mentions
FROM {all_loads} UNPIVOT (city FOR side IN (pickup, delivery))
GROUP BY city
WINDOW alike AS (PARTITION BY lower(nfc_normalize(trim(city))) ORDER BY count(*) DESC, city)
QUALIFY city <> usual_spelling
