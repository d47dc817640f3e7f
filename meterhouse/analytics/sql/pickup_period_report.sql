WITH facts AS (
    SELECT fecha_completa >= '2018-12-01' AS is_current, vendor_id, payment_type, rate_code_id, location_id,
           monto_total_usd AS total
    FROM fact_trips
    JOIN dim_tiempo ON tiempo_id = tiempo_recogida_id
    LEFT JOIN dim_proveedor USING (proveedor_id)
    LEFT JOIN dim_pago USING (pago_id)
    LEFT JOIN dim_tarifa USING (tarifa_id)
    LEFT JOIN dim_ubicacion ON ubicacion_id = ubicacion_recogida_id
    WHERE fecha_completa >= '2018-10-31' AND fecha_completa < '2019-01-01'),
totals AS (
    SELECT CASE 0 WHEN grouping(vendor_id) THEN 'vendor' WHEN grouping(payment_type) THEN 'payment'
                  WHEN grouping(rate_code_id) THEN 'rate' WHEN grouping(location_id) THEN 'pickup_zone'
                  ELSE 'all' END AS breakdown,
           coalesce(vendor_id, payment_type, rate_code_id, location_id) AS code,
           count(*) FILTER (is_current) AS trips,
           coalesce(sum(total) FILTER (is_current), 0)::DECIMAL(20, 2) AS revenue,
           count(*) FILTER (NOT is_current) AS prior_trips,
           coalesce(sum(total) FILTER (NOT is_current), 0)::DECIMAL(20, 2) AS prior_revenue
    FROM facts
    GROUP BY GROUPING SETS ((), vendor_id, payment_type, rate_code_id, location_id))
SELECT *, (revenue - prior_revenue)::DECIMAL(20, 2) AS revenue_change, trips / nullif(prior_trips, 0) AS trips_ratio
FROM totals
