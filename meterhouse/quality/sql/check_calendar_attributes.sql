WITH checks AS (
    SELECT t, anio <> year(t) AS anio, mes <> month(t) AS mes, dia <> day(t) AS dia, hora <> hour(t) AS hora,
           minuto <> minute(t) AS minuto, dia_semana <> isodow(t) AS dia_semana,
           nombre_dia_semana <> dayname(t) AS nombre_dia_semana,
           es_fin_semana <> (isodow(t) > 5)::INTEGER AS es_fin_semana, trimestre <> quarter(t) AS trimestre,
           nombre_mes <> monthname(t) AS nombre_mes, anio_mes <> strftime(t, '%Y-%m') AS anio_mes,
           semana_anio <> CASE WHEN isoyear(t) < year(t) THEN 0 WHEN isoyear(t) > year(t) THEN 53 ELSE week(t) END
               AS semana_anio
    FROM (SELECT *, fecha_completa AS t FROM dim_tiempo))
SELECT column_name, count(*) AS checked, count(*) FILTER (wrong) AS violations, min(t) FILTER (wrong) AS first_violation
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE t) INTO NAME column_name VALUE wrong)
GROUP BY column_name
