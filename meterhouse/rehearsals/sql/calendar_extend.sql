SELECT t AS fecha_completa,
       (SELECT coalesce(max(tiempo_id), 0) FROM dim_tiempo) + row_number() OVER (ORDER BY t) AS tiempo_id,
       year(t)::INTEGER AS anio, month(t)::INTEGER AS mes, day(t)::INTEGER AS dia,
       hour(t)::INTEGER AS hora, minute(t)::INTEGER AS minuto,
       isodow(t)::INTEGER AS dia_semana, dayname(t) AS nombre_dia_semana, (isodow(t) > 5)::INTEGER AS es_fin_semana,
       quarter(t)::INTEGER AS trimestre, monthname(t) AS nombre_mes, strftime(t, '%Y-%m') AS anio_mes,
       CASE WHEN isoyear(t) < year(t) THEN 0 WHEN isoyear(t) > year(t) THEN 53 ELSE week(t) END::INTEGER AS semana_anio,
       0 AS es_feriado, NULL::VARCHAR AS nombre_feriado
FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2019-04-01', INTERVAL 1 MINUTE) wanted(t)
WHERE t NOT IN (SELECT fecha_completa FROM dim_tiempo)
