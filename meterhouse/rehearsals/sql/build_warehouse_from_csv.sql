WITH staged AS (SELECT *, {{trip_measures}} FROM ({{parsed_lines}})),
judged AS (
    SELECT *, coalesce(complete AND fits
                       AND least(pickup_minute, dropoff_minute) >= '2019-02-01'
                       AND greatest(pickup_minute, dropoff_minute) < '2019-04-01'
                       AND vendorid IN (1, 2) AND payment_type BETWEEN 1 AND 6 AND ratecodeid BETWEEN 1 AND 6,
                       false) AS loads
    FROM staged),
zone_ids AS (
    SELECT locationid FROM zone_lookup WHERE borough IS NOT NULL AND zone_name IS NOT NULL
    UNION SELECT pulocationid FROM staged
    UNION SELECT dolocationid FROM staged)
SELECT count(*) AS staged, count(*) FILTER (NOT complete) AS pending,
       count(*) FILTER (complete AND NOT loads) AS rejected, count(*) FILTER (loads) AS loaded,
       59::BIGINT * 1440 AS calendar_minutes, (SELECT count(locationid) FROM zone_ids) AS zones,
       avg(distance) FILTER (loads) AS mean_distance, avg(minutes) FILTER (loads) AS mean_duration,
       avg(total) FILTER (loads) AS mean_total
FROM judged
