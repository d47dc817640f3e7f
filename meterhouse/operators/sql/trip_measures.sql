-- Fragment: columns that derive a staged trip's measures and say whether they fit the fact table.
date_trunc('minute', tpep_pickup_datetime) AS pickup_minute,
date_trunc('minute', tpep_dropoff_datetime) AS dropoff_minute,
pickup_minute IS NOT NULL AND dropoff_minute IS NOT NULL
    AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AS complete,
coalesce(trip_distance, 0.00) AS distance,
date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS minutes,
coalesce(fare_amount, 0.00) AS fare,
coalesce(extra, 0.00) AS plain_surcharge,
coalesce(extra, 0.00) + coalesce(congestion_surcharge, 0.00) AS surcharge,
coalesce(mta_tax, 0.00) AS tax,
coalesce(tip_amount, 0.00) AS tip,
coalesce(tolls_amount, 0.00) AS tolls,
coalesce(improvement_surcharge, 0.00) AS improvement,
coalesce(total_amount, 0.00) AS total,
coalesce(passenger_count, 1) AS passengers,
minutes BETWEEN 0 AND 4294967295 AND passengers BETWEEN 0 AND 255
    AND greatest(abs(distance), abs(fare), abs(tax), abs(tip), abs(tolls), abs(improvement), abs(total)) < 1000000
    AS others_fit,
others_fit AND abs(surcharge) < 1000000 AS fits,
others_fit AND abs(plain_surcharge) < 1000000 AS fits_leniently
