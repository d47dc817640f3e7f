SELECT stage_id, tiempo_recogida_id, tiempo_destino_id,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, proveedor_id, pago_id, tarifa_id,
       minutes AS duracion_minutos, surcharge::DECIMAL(8, 2) AS recargo_usd, total::DECIMAL(8, 2) AS monto_total_usd
FROM ({{strictly_judged}})
WHERE taken AND fits AND tiempo_recogida_id IS NOT NULL AND tiempo_destino_id IS NOT NULL
  AND proveedor_id IS NOT NULL AND pago_id IS NOT NULL AND tarifa_id IS NOT NULL
