WITH unknown AS (
    SELECT location_id,
           CASE WHEN location_id IN (SELECT pulocationid FROM stage_trips) THEN 'pickup' ELSE 'dropoff' END AS seen_as
    FROM (SELECT pulocationid AS location_id FROM stage_trips
          UNION SELECT dolocationid FROM stage_trips
          EXCEPT SELECT location_id FROM dim_ubicacion)
    WHERE location_id IS NOT NULL)
SELECT location_id,
       (SELECT coalesce(max(ubicacion_id), 0) FROM dim_ubicacion)
           + row_number() OVER (ORDER BY seen_as DESC, location_id) AS ubicacion_id,
       'Zona ' || location_id AS zona, 'Desconocido' AS distrito, NULL::VARCHAR AS servicio_zona,
       0 AS es_aeropuerto, seen_as
FROM unknown
