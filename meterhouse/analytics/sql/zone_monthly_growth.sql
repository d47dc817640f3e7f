WITH facts AS (
    SELECT pickup_location_id AS location_id, anio_mes, pickup_date, monto_total_usd
    FROM ({{labelled_facts}})
    WHERE pickup_date IS NOT NULL AND pickup_location_id IS NOT NULL),
months AS (
    SELECT generate_series(date_trunc('month', min(pickup_date)), max(pickup_date), INTERVAL 1 MONTH) FROM facts),
grid AS (
    SELECT location_id, strftime(unnest((FROM months)), '%Y-%m') AS anio_mes
    FROM (SELECT DISTINCT location_id FROM facts)),
counted AS (
    SELECT location_id, anio_mes, count(monto_total_usd) AS trips,
           coalesce(sum(monto_total_usd), 0)::DECIMAL(20, 2) AS revenue
    FROM grid
    LEFT JOIN facts USING (location_id, anio_mes)
    GROUP BY ALL)
SELECT *, trips / nullif(lag(trips) OVER (PARTITION BY location_id ORDER BY anio_mes), 0) AS growth_ratio,
       rank() OVER (PARTITION BY anio_mes ORDER BY trips DESC)::INTEGER AS place
FROM counted
