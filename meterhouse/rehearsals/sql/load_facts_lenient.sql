SELECT stage_id, tiempo_recogida_id, tiempo_destino_id,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, vendorid AS vendor_id,
       coalesce(payment_type, 5) AS payment_type, coalesce(ratecodeid, 99) AS rate_code_id,
       distance::DECIMAL(8, 2) AS distancia_millas, minutes AS duracion_minutos,
       fare::DECIMAL(8, 2) AS tarifa_base_usd, plain_surcharge::DECIMAL(8, 2) AS recargo_usd,
       tax::DECIMAL(8, 2) AS impuesto_mta_usd, tip::DECIMAL(8, 2) AS propina_usd, tolls::DECIMAL(8, 2) AS peaje_usd,
       improvement::DECIMAL(8, 2) AS mejora_recargo_usd, total::DECIMAL(8, 2) AS monto_total_usd,
       passengers AS pasajeros_cantidad, coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag
FROM ({{leniently_judged}})
WHERE loads
