-- Fragment: every fact with the labels of its members, null where a key has none.
SELECT f.*, pt.fecha_completa AS pickup_time, CAST(pt.fecha_completa AS DATE) AS pickup_date,
       pt.anio, pt.mes, pt.dia, pt.hora, pt.dia_semana, pt.es_fin_semana, pt.anio_mes,
       dt.fecha_completa AS dropoff_time, dt.hora AS dropoff_hour,
       pz.location_id AS pickup_location_id, pz.zona AS pickup_zone, pz.distrito AS pickup_borough,
       pz.es_aeropuerto AS pickup_airport,
       dz.location_id AS dropoff_location_id, dz.zona AS dropoff_zone, dz.distrito AS dropoff_borough,
       dz.es_aeropuerto AS dropoff_airport,
       vendor_id, proveedor_nombre, payment_type, metodo_pago_nombre, es_electronico, rate_code_id, tarifa_tipo
FROM fact_trips f
LEFT JOIN dim_tiempo pt ON pt.tiempo_id = tiempo_recogida_id
LEFT JOIN dim_tiempo dt ON dt.tiempo_id = tiempo_destino_id
LEFT JOIN dim_ubicacion pz ON pz.ubicacion_id = ubicacion_recogida_id
LEFT JOIN dim_ubicacion dz ON dz.ubicacion_id = ubicacion_destino_id
LEFT JOIN dim_proveedor USING (proveedor_id)
LEFT JOIN dim_pago USING (pago_id)
LEFT JOIN dim_tarifa USING (tarifa_id)
