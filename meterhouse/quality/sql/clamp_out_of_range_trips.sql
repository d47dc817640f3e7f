WITH trips AS (
    SELECT stage_id, minutes, passengers, [distance, fare, surcharge, tax, tip, tolls, improvement, total] AS amounts,
           list_transform(amounts, lambda x: (sign(x) * least(abs(x), 999999.99))::DECIMAL(8, 2)) AS limited
    FROM (SELECT *, {{trip_measures}} FROM stage_trips)
    WHERE procesado = 0 AND complete AND NOT fits)
SELECT stage_id, limited[1] AS distancia_millas, least(greatest(minutes, 0), 4294967295) AS duracion_minutos,
       limited[2] AS tarifa_base_usd, limited[3] AS recargo_usd, limited[4] AS impuesto_mta_usd,
       limited[5] AS propina_usd, limited[6] AS peaje_usd, limited[7] AS mejora_recargo_usd,
       limited[8] AS monto_total_usd, least(greatest(passengers, 0), 255) AS pasajeros_cantidad,
       (len(list_filter(amounts, lambda x: abs(x) >= 1000000)) + (minutes NOT BETWEEN 0 AND 4294967295)::INTEGER
        + (passengers NOT BETWEEN 0 AND 255)::INTEGER)::INTEGER AS clamped
FROM trips
