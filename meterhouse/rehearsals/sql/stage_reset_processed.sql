SELECT archivo_origen, count(*) AS row_count,
       count(*) FILTER (procesado IS DISTINCT FROM 0 OR fecha_procesamiento IS NOT NULL) AS rows_changed,
       count(*) FILTER (procesado = 0 AND complete) AS eligible_before, count(*) FILTER (complete) AS eligible_after
FROM (SELECT *, {{trip_measures}} FROM stage_trips)
GROUP BY archivo_origen
