WITH keys(table_name, primary_key, natural_key) AS (
    SELECT 'stage_trips', stage_id,
           vendorid || '/' || tpep_pickup_datetime || '/' || tpep_dropoff_datetime || '/' || pulocationid || '/'
               || dolocationid
    FROM stage_trips
    UNION ALL
    SELECT 'fact_trips', viaje_id,
           concat_ws('/', tiempo_recogida_id, tiempo_destino_id, ubicacion_recogida_id, ubicacion_destino_id,
                     proveedor_id, pago_id, tarifa_id)
    FROM fact_trips
    UNION ALL SELECT 'dim_tiempo', tiempo_id, fecha_completa::VARCHAR FROM dim_tiempo
    UNION ALL SELECT 'dim_ubicacion', ubicacion_id, location_id::VARCHAR FROM dim_ubicacion
    UNION ALL SELECT 'dim_proveedor', proveedor_id, vendor_id::VARCHAR FROM dim_proveedor
    UNION ALL SELECT 'dim_pago', pago_id, payment_type::VARCHAR FROM dim_pago
    UNION ALL SELECT 'dim_tarifa', tarifa_id, rate_code_id::VARCHAR FROM dim_tarifa
    UNION ALL
    SELECT unnest(['stage_trips', 'fact_trips', 'dim_tiempo', 'dim_ubicacion', 'dim_proveedor', 'dim_pago',
                   'dim_tarifa']), NULL, NULL),
counts AS (
    SELECT table_name, 'primary' AS key_kind, count(primary_key) AS n FROM keys GROUP BY table_name, primary_key
    UNION ALL
    SELECT table_name, 'natural', count(natural_key) FROM keys GROUP BY table_name, natural_key)
SELECT table_name, key_kind, sum(n)::BIGINT AS rows_checked, count(*) FILTER (n > 0) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, max(n) AS most_rows
FROM counts
GROUP BY table_name, key_kind
