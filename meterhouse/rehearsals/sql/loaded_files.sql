-- Fragment: per file of trip_lines, its text and what a load with February and March in the calendar makes of it.
SELECT * FROM (
    SELECT file_name, string_agg(line_text, chr(10) ORDER BY line_no) AS content FROM trip_lines GROUP BY file_name)
LEFT JOIN (
    SELECT file_name, count(*) FILTER (NOT complete) AS pending, count(*) FILTER (complete AND NOT loads) AS rejected,
           count(*) FILTER (loads) AS loaded, sum(total) FILTER (loads) AS loaded_total
    FROM (
        SELECT *, coalesce(
            complete AND fits
            AND (pickup_minute >= '2019-02-01' AND pickup_minute < '2019-04-01'
                 OR pickup_minute IN (SELECT fecha_completa FROM dim_tiempo))
            AND (dropoff_minute >= '2019-02-01' AND dropoff_minute < '2019-04-01'
                 OR dropoff_minute IN (SELECT fecha_completa FROM dim_tiempo))
            AND vendorid IN (SELECT vendor_id FROM dim_proveedor)
            AND payment_type IN (SELECT payment_type FROM dim_pago)
            AND ratecodeid IN (SELECT rate_code_id FROM dim_tarifa), false) AS loads
        FROM (SELECT *, {{trip_measures}} FROM ({{parsed_lines}})))
    GROUP BY file_name) USING (file_name)
