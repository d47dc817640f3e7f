SELECT row_number() OVER (ORDER BY sum(monto_total_usd) DESC, pickup_location_id, dropoff_location_id)::INTEGER
           AS place,
       pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone, count(*) AS trips,
       sum(monto_total_usd)::DECIMAL(20, 2) AS revenue
FROM ({{labelled_facts}})
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone
QUALIFY place <= 20
