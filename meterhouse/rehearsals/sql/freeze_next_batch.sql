SELECT stage_id, row_number() OVER (ORDER BY stage_id)::INTEGER AS place, vendorid,
       tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount,
       ubicacion_recogida_id IS NULL AS new_pickup_zone, ubicacion_destino_id IS NULL AS new_dropoff_zone
FROM ({{strictly_judged}})
WHERE taken AND vendorid IS NOT NULL AND pickup_minute::DATE = '2019-01-01'
ORDER BY stage_id
LIMIT 20
