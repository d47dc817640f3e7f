SELECT archivo_origen, count(*) AS total_registros, count(*) - count(vendorid) AS null_vendor,
       count(*) - count(tpep_pickup_datetime) AS null_pickup_time,
       count(*) - count(pulocationid) AS null_pickup_location,
       count(*) - count(*) FILTER (trip_distance >= 0) AS invalid_distance,
       count(*) - count(*) FILTER (total_amount >= 0) AS invalid_amount,
       count(*) - count(*) FILTER (vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
                                   AND pulocationid IS NOT NULL AND trip_distance >= 0 AND total_amount >= 0)
           AS faulty_rows
FROM stage_trips
GROUP BY archivo_origen
