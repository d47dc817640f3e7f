WITH under_way AS (
    SELECT start, count(*) AS trips
    FROM (SELECT fecha_completa + to_minutes(unnest(range(duracion_minutos))) AS start
          FROM fact_trips
          JOIN dim_tiempo ON tiempo_id = tiempo_recogida_id)
    GROUP BY start)
SELECT date_trunc('hour', start) AS hour_start, max(trips) AS peak_trips,
       first(start ORDER BY trips DESC, start) AS peak_minute, sum(trips)::BIGINT AS trip_minutes
FROM under_way
GROUP BY hour_start
