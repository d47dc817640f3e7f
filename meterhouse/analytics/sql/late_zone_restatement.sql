SELECT pickup_borough AS old_borough, coalesce(borough, pickup_borough) AS new_borough,
       count(DISTINCT pickup_location_id) AS zones, count(*) AS trips, sum(monto_total_usd)::DECIMAL(20, 2) AS revenue
FROM ({{labelled_facts}})
LEFT JOIN zone_lookup ON locationid = pickup_location_id AND zone_name IS NOT NULL
WHERE pickup_location_id IS NOT NULL
GROUP BY ALL
