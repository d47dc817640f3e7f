WITH calendar AS (
    SELECT fecha_completa FROM dim_tiempo
    UNION SELECT * FROM range(TIMESTAMP '2019-02-01', TIMESTAMP '2019-04-01', INTERVAL 1 MINUTE))
SELECT pickup_minute::DATE AS pickup_date, count(*) AS trips,
       sum(total)::DECIMAL(20, 2) AS revenue, sum(surcharge)::DECIMAL(20, 2) AS surcharges
FROM (SELECT *, {{trip_measures}} FROM ({{parsed_lines}}))
WHERE complete AND fits
  AND pickup_minute IN (FROM calendar) AND dropoff_minute IN (FROM calendar)
  AND vendorid IN (SELECT vendor_id FROM dim_proveedor)
  AND payment_type IN (SELECT payment_type FROM dim_pago)
  AND ratecodeid IN (SELECT rate_code_id FROM dim_tarifa)
GROUP BY pickup_date
