SELECT viaje_id,
       min(viaje_id) OVER (PARTITION BY
           tiempo_recogida_id, tiempo_destino_id, ubicacion_recogida_id, ubicacion_destino_id, proveedor_id, pago_id,
           tarifa_id, distancia_millas, duracion_minutos, tarifa_base_usd, recargo_usd, impuesto_mta_usd, propina_usd,
           peaje_usd, mejora_recargo_usd, monto_total_usd, pasajeros_cantidad, store_and_fwd_flag) AS kept_viaje_id,
       monto_total_usd
FROM fact_trips
QUALIFY viaje_id <> kept_viaje_id
