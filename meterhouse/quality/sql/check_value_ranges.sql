WITH limits(column_name, low, high) AS (
    SELECT unnest(['distancia_millas', 'tarifa_base_usd', 'recargo_usd', 'impuesto_mta_usd', 'propina_usd',
                   'peaje_usd', 'mejora_recargo_usd', 'monto_total_usd']), -999999.99, 999999.99
    UNION ALL
    VALUES ('duracion_minutos', 0, 4294967295), ('pasajeros_cantidad', 0, 255), ('store_and_fwd_flag', 0, 1),
           ('zona', 0, 100), ('distrito', 0, 50), ('servicio_zona', 0, 50)),
incoming AS (
    SELECT trip_distance AS distancia_millas, minutes AS duracion_minutos, fare_amount AS tarifa_base_usd,
           surcharge AS recargo_usd, mta_tax AS impuesto_mta_usd, tip_amount AS propina_usd, tolls_amount AS peaje_usd,
           improvement_surcharge AS mejora_recargo_usd, total_amount AS monto_total_usd,
           passenger_count AS pasajeros_cantidad, length(store_and_fwd_flag) AS store_and_fwd_flag
    FROM (SELECT *, {{trip_measures}} FROM stage_trips)
    UNION ALL BY NAME
    SELECT length(zone_name) AS zona, length(borough) AS distrito, length(service_zone) AS servicio_zona
    FROM zone_lookup),
cells AS (UNPIVOT (SELECT COLUMNS(*)::DECIMAL(20, 2) FROM incoming) ON COLUMNS(*) INTO NAME column_name VALUE x)
SELECT column_name, count(x) AS checked, count(*) FILTER (x < low) AS too_low, count(*) FILTER (x > high) AS too_high,
       min(x) AS lowest, max(x) AS highest
FROM limits
LEFT JOIN cells USING (column_name)
GROUP BY column_name
