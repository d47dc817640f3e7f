WITH bands AS (
    SELECT payment_type,
           least((propina_usd * 10000)::BIGINT // (tarifa_base_usd * 100)::BIGINT // 5 * 5, 50)::INTEGER AS band,
           count(*) AS trips
    FROM fact_trips
    JOIN dim_pago USING (pago_id)
    WHERE tarifa_base_usd > 0 AND propina_usd >= 0
    GROUP BY ALL)
SELECT *, trips / sum(trips) OVER method AS trip_share,
       sum(trips) OVER (method ORDER BY band) / sum(trips) OVER method AS cumulative_share
FROM bands
WINDOW method AS (PARTITION BY payment_type)
