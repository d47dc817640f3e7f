SELECT pickup_borough, dropoff_borough, es_fin_semana, count(*) AS trips,
       sum(pasajeros_cantidad)::BIGINT AS passengers, sum(monto_total_usd)::DECIMAL(20, 2) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough, es_fin_semana) AS outflow_share
FROM ({{labelled_facts}})
WHERE pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_borough, dropoff_borough, es_fin_semana
