SELECT *, pickup_facts = 0 AND dropoff_facts = 0 AS deleted
FROM (SELECT location_id, ubicacion_id,
             (SELECT count(*) FROM fact_trips WHERE ubicacion_recogida_id = ubicacion_id) AS pickup_facts,
             (SELECT count(*) FROM fact_trips WHERE ubicacion_destino_id = ubicacion_id) AS dropoff_facts
      FROM dim_ubicacion
      WHERE location_id NOT IN (SELECT locationid FROM zone_lookup))
