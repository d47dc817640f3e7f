SELECT pickup_date, pickup_location_id AS location_id, count(*) AS trips,
       sum(monto_total_usd)::DECIMAL(20, 2) AS revenue, sum(coalesce(propina_usd, 0))::DECIMAL(20, 2) AS tips,
       CASE count(*) FILTER (creacion_fecha >= '2018-12-01')
           WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS merge_action
FROM ({{labelled_facts}})
WHERE pickup_date IS NOT NULL AND pickup_location_id IS NOT NULL
GROUP BY pickup_date, pickup_location_id
