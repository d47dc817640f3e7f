WITH neighbours AS (
    SELECT fecha_completa + INTERVAL 1 MINUTE AS gap_start, lead(fecha_completa) OVER (ORDER BY fecha_completa) AS after
    FROM dim_tiempo
    QUALIFY after > gap_start)
SELECT gap_start, after - INTERVAL 1 MINUTE AS gap_end, date_sub('minute', gap_start, after) AS minutes,
       (SELECT count(*) FROM stage_trips WHERE tpep_pickup_datetime >= gap_start AND tpep_pickup_datetime < after)
           AS pickups,
       (SELECT count(*) FROM stage_trips WHERE tpep_dropoff_datetime >= gap_start AND tpep_dropoff_datetime < after)
           AS dropoffs
FROM neighbours
