SELECT vendor_id, proveedor_nombre, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share,
       sum(monto_total_usd)::DECIMAL(20, 2) AS revenue, avg(distancia_millas) AS mean_distance,
       avg(duracion_minutos) AS mean_duration, avg(propina_usd) AS mean_tip
FROM fact_trips
JOIN dim_proveedor USING (proveedor_id)
GROUP BY vendor_id, proveedor_nombre
