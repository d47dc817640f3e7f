SELECT pickup_location_id, dropoff_location_id, trips, sorted[ceil(0.5 * trips)::BIGINT] AS p50_minutes,
       sorted[ceil(0.9 * trips)::BIGINT] AS p90_minutes, sorted[ceil(0.99 * trips)::BIGINT] AS p99_minutes,
       sorted[trips] AS max_minutes
FROM (SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, list_sort(list(duracion_minutos)) AS sorted
      FROM ({{labelled_facts}})
      WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
      GROUP BY ALL)
