WITH facts AS (
    SELECT * FROM ({{labelled_facts}})
    WHERE hora IS NOT NULL AND dropoff_hour IS NOT NULL
      AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL),
grid AS (
    SELECT location_id, unnest(range(24))::INTEGER AS hora
    FROM (SELECT pickup_location_id AS location_id FROM facts UNION SELECT dropoff_location_id FROM facts)),
counted AS (
    SELECT *,
           (SELECT count(*) FROM facts f WHERE pickup_location_id = location_id AND f.hora = g.hora) AS pickups,
           (SELECT count(*) FROM facts WHERE dropoff_location_id = location_id AND dropoff_hour = g.hora) AS dropoffs
    FROM grid g)
SELECT *, dropoffs - pickups AS net_flow,
       sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hora)::BIGINT AS running_net
FROM counted
