-- Fragment: every fact, and whether its keys have members.
SELECT *, has_pickup_zone AND has_dropoff_zone AND has_vendor AND has_payment AND has_rate AS has_codes
FROM (
    SELECT *,
           tiempo_recogida_id IN (SELECT tiempo_id FROM dim_tiempo)
               AND tiempo_destino_id IN (SELECT tiempo_id FROM dim_tiempo) AS has_times,
           ubicacion_recogida_id IN (SELECT ubicacion_id FROM dim_ubicacion) AS has_pickup_zone,
           ubicacion_destino_id IN (SELECT ubicacion_id FROM dim_ubicacion) AS has_dropoff_zone,
           proveedor_id IN (SELECT proveedor_id FROM dim_proveedor) AS has_vendor,
           pago_id IN (SELECT pago_id FROM dim_pago) AS has_payment,
           tarifa_id IN (SELECT tarifa_id FROM dim_tarifa) AS has_rate
    FROM fact_trips)
