-- Fragment: the facts made from the taken rows in `judged`. A new id is the highest plus the row's place.
SELECT stage_id,
       (SELECT coalesce(max(viaje_id), 0) FROM fact_trips) + place AS viaje_id,
       tiempo_recogida_id, tiempo_destino_id, ubicacion_recogida_id, ubicacion_destino_id,
       proveedor_id, pago_id, tarifa_id,
       distance::DECIMAL(8, 2) AS distancia_millas, minutes AS duracion_minutos,
       fare::DECIMAL(8, 2) AS tarifa_base_usd, surcharge::DECIMAL(8, 2) AS recargo_usd,
       tax::DECIMAL(8, 2) AS impuesto_mta_usd, tip::DECIMAL(8, 2) AS propina_usd, tolls::DECIMAL(8, 2) AS peaje_usd,
       improvement::DECIMAL(8, 2) AS mejora_recargo_usd, total::DECIMAL(8, 2) AS monto_total_usd,
       passengers AS pasajeros_cantidad, store_and_fwd_flag
FROM (SELECT *, row_number() OVER (ORDER BY stage_id) AS place FROM judged)
WHERE reason IS NULL
