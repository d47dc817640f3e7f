WITH staged AS (
    SELECT *, {{trip_measures}},
           CASE WHEN contains(file_name, '2019-02') THEN 1 ELSE 2 END AS run_no,
           TIMESTAMP '2019-02-01' + to_months(run_no) AS calendar_end
    FROM ({{parsed_lines}})),
judged AS (
    SELECT *, coalesce(
        complete AND fits
        AND (pickup_minute >= '2019-02-01' AND pickup_minute < calendar_end
             OR pickup_minute IN (SELECT fecha_completa FROM dim_tiempo))
        AND (dropoff_minute >= '2019-02-01' AND dropoff_minute < calendar_end
             OR dropoff_minute IN (SELECT fecha_completa FROM dim_tiempo))
        AND (vendorid IN (1, 2) OR vendorid IN (SELECT vendor_id FROM dim_proveedor))
        AND (payment_type BETWEEN 1 AND 6 OR payment_type IN (SELECT payment_type FROM dim_pago))
        AND (ratecodeid BETWEEN 1 AND 6 OR ratecodeid IN (SELECT rate_code_id FROM dim_tarifa)), false) AS loads
    FROM staged)
SELECT file_name AS archivo_origen, run_no, count(*) AS staged, count(*) FILTER (NOT complete) AS pending,
       count(*) FILTER (complete AND NOT loads) AS rejected, count(*) FILTER (loads) AS loaded,
       coalesce(sum(total) FILTER (loads), 0)::DECIMAL(20, 2) AS loaded_total
FROM judged
GROUP BY file_name, run_no
