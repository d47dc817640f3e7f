SELECT dia_semana, hora, count(*) AS trips, avg(duracion_minutos) AS mean_duration,
       sum(monto_total_usd)::DECIMAL(20, 2) AS revenue
FROM fact_trips
JOIN dim_tiempo ON tiempo_id = tiempo_recogida_id
GROUP BY ALL
