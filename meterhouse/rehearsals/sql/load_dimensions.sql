WITH wanted_zones AS (
    SELECT locationid FROM zone_lookup WHERE borough IS NOT NULL AND zone_name IS NOT NULL
    UNION SELECT pulocationid FROM stage_trips
    UNION SELECT dolocationid FROM stage_trips),
growth AS (
    SELECT 'dim_tiempo' AS table_name, count(*) AS rows_before, max(tiempo_id) AS highest,
           (SELECT count(*) FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2019-02-01', INTERVAL 1 MINUTE) t(start)
            WHERE start NOT IN (SELECT fecha_completa FROM dim_tiempo)) AS rows_inserted
    FROM dim_tiempo
    UNION ALL
    SELECT 'dim_ubicacion', count(*), max(ubicacion_id),
           (SELECT count(locationid) FROM wanted_zones WHERE locationid NOT IN (SELECT location_id FROM dim_ubicacion))
    FROM dim_ubicacion
    UNION ALL
    SELECT 'dim_proveedor', count(*), max(proveedor_id), 2 - count(*) FILTER (vendor_id IN (1, 2)) FROM dim_proveedor
    UNION ALL
    SELECT 'dim_pago', count(*), max(pago_id), 6 - count(*) FILTER (payment_type BETWEEN 1 AND 6) FROM dim_pago
    UNION ALL
    SELECT 'dim_tarifa', count(*), max(tarifa_id), 6 - count(*) FILTER (rate_code_id BETWEEN 1 AND 6) FROM dim_tarifa)
SELECT table_name, rows_before, rows_inserted, rows_before + rows_inserted AS rows_after,
       CASE WHEN rows_after > 0 THEN coalesce(highest, 0) + rows_inserted END AS highest_key
FROM growth
