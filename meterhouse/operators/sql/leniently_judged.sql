-- Fragment: every staged row with its time keys at hour grain, and whether a load of January takes and loads it.
WITH hours AS (SELECT date_trunc('hour', fecha_completa) AS start, min(tiempo_id) AS id FROM dim_tiempo GROUP BY 1)
SELECT s.*, p.id AS tiempo_recogida_id, d.id AS tiempo_destino_id,
       coalesce(procesado = 0 AND complete AND vendorid IS NOT NULL
                AND pickup_minute >= '2019-01-01' AND pickup_minute < '2019-02-01', false) AS taken,
       taken AND fits_leniently AND p.id IS NOT NULL AND d.id IS NOT NULL
           AND (vendorid IN (0, 4) OR vendorid IN (SELECT vendor_id FROM dim_proveedor))
           AND coalesce(s.payment_type, 5) IN (SELECT payment_type FROM dim_pago)
           AND (coalesce(ratecodeid, 99) = 99 OR ratecodeid IN (SELECT rate_code_id FROM dim_tarifa)) AS loads
FROM (SELECT *, {{trip_measures}} FROM stage_trips) s
LEFT JOIN hours p ON p.start = date_trunc('hour', pickup_minute)
LEFT JOIN hours d ON d.start = date_trunc('hour', dropoff_minute)
