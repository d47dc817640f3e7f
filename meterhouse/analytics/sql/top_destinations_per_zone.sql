SELECT pickup_location_id,
       row_number() OVER (PARTITION BY pickup_location_id
                          ORDER BY sum(monto_total_usd) DESC, dropoff_location_id)::INTEGER AS place,
       dropoff_location_id, count(*) AS trips, sum(monto_total_usd)::DECIMAL(20, 2) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS trip_share
FROM ({{labelled_facts}})
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
QUALIFY place <= 3
