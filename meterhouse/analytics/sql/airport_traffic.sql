WITH facts AS ({{labelled_facts}}),
ends AS (
    SELECT pickup_location_id AS location_id, 'from' AS direction, hora, pickup_zone AS zona,
           pasajeros_cantidad, monto_total_usd, distancia_millas
    FROM facts WHERE pickup_airport = 1
    UNION ALL
    SELECT dropoff_location_id, 'to', dropoff_hour, dropoff_zone, pasajeros_cantidad, monto_total_usd, distancia_millas
    FROM facts WHERE dropoff_airport = 1)
SELECT location_id, direction, hora, zona, count(*) AS trips, sum(pasajeros_cantidad)::BIGINT AS passengers,
       sum(monto_total_usd)::DECIMAL(20, 2) AS revenue, avg(distancia_millas) AS mean_distance
FROM ends
WHERE hora IS NOT NULL
GROUP BY ALL
