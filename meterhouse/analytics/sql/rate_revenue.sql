SELECT rate_code_id, tarifa_tipo, count(*) AS trips, sum(monto_total_usd)::DECIMAL(20, 2) AS revenue,
       sum(distancia_millas)::DECIMAL(20, 2) AS miles, revenue / trips AS revenue_per_trip,
       revenue / nullif(miles, 0) AS revenue_per_mile
FROM fact_trips
JOIN dim_tarifa USING (tarifa_id)
GROUP BY rate_code_id, tarifa_tipo
