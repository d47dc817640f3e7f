SELECT payment_type, metodo_pago_nombre, es_electronico, count(*) AS trips,
       count(*) / sum(count(*)) OVER () AS trip_share, count(*) FILTER (propina_usd > 0) AS tipped_trips,
       avg(propina_usd) AS mean_tip, sum(coalesce(propina_usd, 0)) / nullif(sum(tarifa_base_usd), 0) AS tip_ratio
FROM fact_trips
JOIN dim_pago USING (pago_id)
GROUP BY payment_type, metodo_pago_nombre, es_electronico
