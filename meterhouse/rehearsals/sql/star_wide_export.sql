SELECT viaje_id, pickup_date, pickup_time, dropoff_time, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough,
       proveedor_nombre, metodo_pago_nombre, tarifa_tipo, distancia_millas, duracion_minutos, tarifa_base_usd,
       recargo_usd, impuesto_mta_usd, propina_usd, peaje_usd, mejora_recargo_usd, monto_total_usd,
       pasajeros_cantidad, store_and_fwd_flag
FROM ({{labelled_facts}})
