WITH facts AS (
    SELECT pickup_time AS pickup_minute, dropoff_time AS dropoff_minute, pickup_location_id AS pulocationid,
           dropoff_location_id AS dolocationid, vendor_id AS vendorid, monto_total_usd AS total, count(*) AS n
    FROM ({{labelled_facts}})
    GROUP BY ALL)
SELECT stage_id, archivo_origen, total_amount, coalesce(n, 0) AS matching_facts
FROM (SELECT *, {{trip_measures}} FROM stage_trips WHERE procesado = 1)
LEFT JOIN facts USING (pickup_minute, dropoff_minute, pulocationid, dolocationid, vendorid, total)
QUALIFY matching_facts < row_number() OVER (
    PARTITION BY pickup_minute, dropoff_minute, pulocationid, dolocationid, vendorid, total ORDER BY stage_id)
