SELECT stage_id, reason AS first_reason,
       CASE WHEN tiempo_recogida_id IS NULL AND pickup_minute::DATE NOT BETWEEN '2019-01-01' AND '2019-02-28'
                THEN 'pickup_time'
            WHEN tiempo_destino_id IS NULL AND dropoff_minute::DATE NOT BETWEEN '2019-01-01' AND '2019-02-28'
                THEN 'dropoff_time'
            WHEN proveedor_id IS NULL AND (vendorid IN (0, 4)) IS NOT TRUE THEN 'vendor'
            WHEN pago_id IS NULL AND payment_type IS DISTINCT FROM 6 THEN 'payment'
            WHEN tarifa_id IS NULL AND (ratecodeid IN (6, 99)) IS NOT TRUE THEN 'rate'
            WHEN NOT fits THEN 'out_of_range'
            ELSE 'loaded' END AS outcome
FROM ({{strictly_judged}})
WHERE taken AND reason IS NOT NULL
