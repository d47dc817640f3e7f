WITH listed AS (SELECT * FROM zone_lookup WHERE zone_name IS NOT NULL AND borough IS NOT NULL)
SELECT location_id, ubicacion_id, coalesce(zone_name, zona) AS zona, coalesce(borough, distrito) AS distrito,
       servicio_zona, es_aeropuerto, creacion_fecha,
       CASE WHEN zone_name <> u.zona OR borough <> u.distrito THEN TIMESTAMP '2019-02-05'
            ELSE actualizacion_fecha END AS actualizacion_fecha
FROM dim_ubicacion u
LEFT JOIN listed ON locationid = location_id
UNION ALL
SELECT locationid, (SELECT coalesce(max(ubicacion_id), 0) FROM dim_ubicacion) + row_number() OVER (ORDER BY locationid),
       zone_name, borough, service_zone, contains(lower(strip_accents(zone_name)), 'airport')::INTEGER,
       TIMESTAMP '2019-02-05', TIMESTAMP '2019-02-05'
FROM listed
WHERE locationid NOT IN (SELECT location_id FROM dim_ubicacion)
