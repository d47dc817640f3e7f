WITH RECURSIVE links AS (
    SELECT pickup_location_id AS location_id, dropoff_location_id AS main_destination
    FROM ({{labelled_facts}})
    WHERE pickup_location_id <> dropoff_location_id
    GROUP BY pickup_location_id, dropoff_location_id
    QUALIFY row_number() OVER (PARTITION BY pickup_location_id ORDER BY count(*) DESC, dropoff_location_id) = 1),
neighbours(a, b) AS (FROM links UNION SELECT main_destination, location_id FROM links),
reachable(location_id, other) AS (
    SELECT location_id, location_id FROM dim_ubicacion
    UNION
    SELECT location_id, b FROM reachable JOIN neighbours ON a = other)
SELECT location_id, main_destination, min(other) AS area_id, count(*) AS area_zones
FROM reachable
LEFT JOIN links USING (location_id)
GROUP BY location_id, main_destination
