SELECT anio_mes, vendor_id, payment_type, rate_code_id, count(*) AS trips,
       sum(monto_total_usd)::DECIMAL(20, 2) AS revenue, sum(coalesce(propina_usd, 0))::DECIMAL(20, 2) AS tips,
       sum(pasajeros_cantidad)::BIGINT AS passengers
FROM fact_trips
JOIN dim_tiempo ON tiempo_id = tiempo_recogida_id
JOIN dim_proveedor USING (proveedor_id)
JOIN dim_pago USING (pago_id)
JOIN dim_tarifa USING (tarifa_id)
GROUP BY CUBE (anio_mes, vendor_id, payment_type, rate_code_id)
HAVING count(*) > 0
