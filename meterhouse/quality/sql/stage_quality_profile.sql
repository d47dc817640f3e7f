SELECT count(*) AS total_registros, nullif(count(*), 0) - count(vendorid) AS null_vendor,
       nullif(count(*), 0) - count(tpep_pickup_datetime) AS null_pickup_time,
       nullif(count(*), 0) - count(pulocationid) AS null_pickup_location,
       nullif(count(*), 0) - count(*) FILTER (trip_distance >= 0) AS invalid_distance,
       nullif(count(*), 0) - count(*) FILTER (total_amount >= 0) AS invalid_amount
FROM stage_trips
