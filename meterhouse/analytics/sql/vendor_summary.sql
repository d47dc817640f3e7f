SELECT min(proveedor_nombre) AS proveedor_nombre, count(*) AS total_viajes, {{mean_total_in_cents}} AS tarifa_promedio
FROM (SELECT proveedor_id, monto_total_usd AS total FROM fact_trips)
JOIN dim_proveedor USING (proveedor_id)
GROUP BY lower(strip_accents(proveedor_nombre))
ORDER BY 2 DESC, 1
