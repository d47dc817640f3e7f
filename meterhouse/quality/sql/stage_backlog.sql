SELECT archivo_origen,
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'no_time'
            WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'no_zone'
            WHEN vendorid IS NULL THEN 'no_vendor' ELSE 'ready' END AS state,
       count(*) AS trips, min(stage_id) AS first_stage_id, min(fecha_carga) AS oldest_load
FROM stage_trips
WHERE procesado = 0
GROUP BY archivo_origen, state
