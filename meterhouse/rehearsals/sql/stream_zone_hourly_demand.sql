SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips,
       sum(coalesce(passenger_count, 1))::BIGINT AS passengers, sum(coalesce(total_amount, 0))::DECIMAL(20, 2) AS amount
FROM stage_trips
WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
GROUP BY pulocationid, hour_start
