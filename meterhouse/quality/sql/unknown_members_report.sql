WITH waiting AS (SELECT * FROM ({{strictly_judged}}) WHERE procesado = 0),
unknown(field_name, code, stage_id, total) AS (
    SELECT 'vendorid', vendorid, stage_id, total FROM waiting WHERE proveedor_id IS NULL
    UNION ALL SELECT 'payment_type', payment_type, stage_id, total FROM waiting WHERE pago_id IS NULL
    UNION ALL SELECT 'ratecodeid', ratecodeid, stage_id, total FROM waiting WHERE tarifa_id IS NULL
    UNION ALL SELECT 'pulocationid', pulocationid, stage_id, total FROM waiting WHERE ubicacion_recogida_id IS NULL
    UNION ALL SELECT 'dolocationid', dolocationid, stage_id, total FROM waiting WHERE ubicacion_destino_id IS NULL)
SELECT field_name, code, count(*) AS trips, sum(total)::DECIMAL(20, 2) AS amount, min(stage_id) AS first_stage_id
FROM unknown
GROUP BY field_name, code
