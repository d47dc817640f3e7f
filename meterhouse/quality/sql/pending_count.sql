SELECT count(tpep_dropoff_datetime - tpep_pickup_datetime) FILTER (procesado = 0) AS pendientes
FROM stage_trips
