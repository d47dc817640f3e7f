SELECT ['hour', 'day', 'month', 'year', 'all'][1 + bit_count(grouping(anio, mes, dia, hora))] AS grain,
       anio, mes, dia, hora, count(*) AS trips, sum(monto_total_usd)::DECIMAL(20, 2) AS revenue
FROM fact_trips
JOIN dim_tiempo ON tiempo_id = tiempo_recogida_id
GROUP BY ROLLUP (anio, mes, dia, hora)
HAVING count(*) > 0
