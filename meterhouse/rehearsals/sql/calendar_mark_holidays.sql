WITH holidays AS (
    SELECT holiday_date, left(first(holiday_name ORDER BY holiday_name IS NULL, holiday_id), 50) AS nombre_feriado
    FROM holiday_list WHERE holiday_date IS NOT NULL GROUP BY holiday_date),
dates AS (
    SELECT fecha_completa::DATE AS on_date, count(DISTINCT tiempo_id) AS members, count(viaje_id) AS trips,
           coalesce(sum(monto_total_usd), 0)::DECIMAL(20, 2) AS revenue
    FROM dim_tiempo LEFT JOIN fact_trips ON tiempo_recogida_id = tiempo_id GROUP BY 1),
ordinary AS (SELECT * FROM dates WHERE trips > 0 AND on_date NOT IN (SELECT holiday_date FROM holidays))
SELECT holiday_date, nombre_feriado, d.members AS "minutes", d.trips, d.revenue, count(o.on_date) AS like_days,
       avg(o.trips) AS like_trips, avg(o.revenue::DOUBLE) AS like_revenue, d.trips / avg(o.trips) AS demand_ratio
FROM holidays
JOIN dates d ON d.on_date = holiday_date
LEFT JOIN ordinary o ON isodow(o.on_date) = isodow(holiday_date)
GROUP BY holiday_date, nombre_feriado, d.members, d.trips, d.revenue
