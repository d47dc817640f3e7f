WITH moves AS (SELECT ubicacion_id AS old_key, row_number() OVER (ORDER BY location_id) AS new_key FROM dim_ubicacion)
SELECT viaje_id, coalesce(p.new_key, f.ubicacion_recogida_id) AS ubicacion_recogida_id,
       coalesce(d.new_key, f.ubicacion_destino_id) AS ubicacion_destino_id,
       coalesce(p.new_key <> p.old_key OR d.new_key <> d.old_key, false) AS changed
FROM fact_trips f
LEFT JOIN moves p ON p.old_key = f.ubicacion_recogida_id
LEFT JOIN moves d ON d.old_key = f.ubicacion_destino_id
