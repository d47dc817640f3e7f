-- Fragment: every staged row with its keys at minute grain, whether a load takes it, and why it would fail.
SELECT s.*, coalesce(procesado = 0 AND complete, false) AS taken,
       pt.tiempo_id AS tiempo_recogida_id, dt.tiempo_id AS tiempo_destino_id,
       pz.ubicacion_id AS ubicacion_recogida_id, dz.ubicacion_id AS ubicacion_destino_id,
       proveedor_id, pago_id, tarifa_id,
       CASE WHEN pt.tiempo_id IS NULL THEN 'pickup_time'
            WHEN dt.tiempo_id IS NULL THEN 'dropoff_time'
            WHEN pz.ubicacion_id IS NULL THEN 'pickup_zone'
            WHEN dz.ubicacion_id IS NULL THEN 'dropoff_zone'
            WHEN proveedor_id IS NULL THEN 'vendor'
            WHEN pago_id IS NULL THEN 'payment'
            WHEN tarifa_id IS NULL THEN 'rate'
            WHEN NOT fits THEN 'out_of_range' END AS reason
FROM (SELECT *, {{trip_measures}} FROM stage_trips) s
LEFT JOIN dim_tiempo pt ON pt.fecha_completa = pickup_minute
LEFT JOIN dim_tiempo dt ON dt.fecha_completa = dropoff_minute
LEFT JOIN dim_ubicacion pz ON pz.location_id = pulocationid
LEFT JOIN dim_ubicacion dz ON dz.location_id = dolocationid
LEFT JOIN dim_proveedor ON vendor_id = vendorid
LEFT JOIN dim_pago p ON p.payment_type = s.payment_type
LEFT JOIN dim_tarifa ON rate_code_id = ratecodeid
