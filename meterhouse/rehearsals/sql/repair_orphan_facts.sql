WITH stand_in AS (
    SELECT (SELECT coalesce(min(ubicacion_id) FILTER (location_id = 0), max(ubicacion_id) + 1, 1) FROM dim_ubicacion)
               AS zone_key,
           (SELECT coalesce(min(proveedor_id) FILTER (vendor_id = 0), max(proveedor_id) + 1, 1) FROM dim_proveedor)
               AS vendor_key,
           (SELECT coalesce(min(pago_id) FILTER (payment_type = 5), max(pago_id) + 1, 1) FROM dim_pago) AS payment_key,
           (SELECT coalesce(min(tarifa_id) FILTER (rate_code_id = 99), max(tarifa_id) + 1, 1) FROM dim_tarifa)
               AS rate_key)
SELECT viaje_id, if(has_times, 'repaired', 'quarantined') AS outcome, tiempo_recogida_id, tiempo_destino_id,
       if(has_times AND NOT has_pickup_zone, zone_key, ubicacion_recogida_id) AS ubicacion_recogida_id,
       if(has_times AND NOT has_dropoff_zone, zone_key, ubicacion_destino_id) AS ubicacion_destino_id,
       if(has_times AND NOT has_vendor, vendor_key, proveedor_id) AS proveedor_id,
       if(has_times AND NOT has_payment, payment_key, pago_id) AS pago_id,
       if(has_times AND NOT has_rate, rate_key, tarifa_id) AS tarifa_id,
       monto_total_usd, creacion_fecha,
       if(has_times, TIMESTAMP '2019-02-05', actualizacion_fecha) AS actualizacion_fecha
FROM ({{facts_with_verdicts}}), stand_in
WHERE NOT (has_times AND has_codes)
