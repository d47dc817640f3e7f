WITH trips AS (SELECT *, pickup_minute::DATE AS day FROM ({{leniently_judged}}) WHERE taken),
new_zones AS (
    SELECT zone, min(day) AS day
    FROM (SELECT unnest([pulocationid, dolocationid]) AS zone, day FROM trips)
    WHERE zone NOT IN (SELECT location_id FROM dim_ubicacion)
    GROUP BY zone),
days AS (SELECT DATE '2019-01-01' + i::INTEGER AS pickup_date FROM range(31) t(i))
SELECT pickup_date, count(stage_id) AS taken, count(*) FILTER (loads) AS loaded,
       count(*) FILTER (NOT loads) AS rejected,
       (SELECT count(*) FROM new_zones z WHERE z.day = pickup_date) AS zones_added,
       coalesce(sum(total) FILTER (loads), 0)::DECIMAL(20, 2) AS loaded_total
FROM days
LEFT JOIN trips ON day = pickup_date
GROUP BY pickup_date
