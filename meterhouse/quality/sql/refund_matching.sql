WITH ranked AS (
    SELECT *, abs(total_amount) AS amount,
           row_number() OVER (PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                                           dolocationid, total_amount ORDER BY stage_id) AS k
    FROM stage_trips)
SELECT refund.stage_id AS refund_stage_id, charge.stage_id AS charge_stage_id, refund.total_amount
FROM (FROM ranked WHERE total_amount < 0) refund
LEFT JOIN (FROM ranked WHERE total_amount > 0) charge
    USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, amount, k)
