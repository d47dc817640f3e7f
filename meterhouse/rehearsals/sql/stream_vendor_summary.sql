SELECT vendor_id, proveedor_nombre, count(*) AS total_viajes, sum(total)::DECIMAL(20, 2) AS revenue,
       {{mean_total_in_cents}} AS tarifa_promedio
FROM (SELECT proveedor_id, monto_total_usd AS total FROM fact_trips)
JOIN dim_proveedor USING (proveedor_id)
GROUP BY vendor_id, proveedor_nombre
