WITH paid AS (SELECT * FROM fact_trips WHERE tarifa_base_usd > 0),
quartiles AS (
    SELECT ubicacion_recogida_id, ubicacion_destino_id, tarifa_id,
           list_sort(list(tarifa_base_usd))[(count(*) + 3) // 4] AS q1,
           list_sort(list(tarifa_base_usd))[(3 * count(*) + 3) // 4] AS q3
    FROM paid
    GROUP BY ubicacion_recogida_id, ubicacion_destino_id, tarifa_id
    HAVING count(*) >= 8)
SELECT viaje_id, tarifa_base_usd, q1, q3, CASE WHEN tarifa_base_usd > q3 THEN 'high' ELSE 'low' END AS side
FROM paid
JOIN quartiles USING (ubicacion_recogida_id, ubicacion_destino_id, tarifa_id)
WHERE 2 * greatest(tarifa_base_usd - q3, q1 - tarifa_base_usd) > 3 * (q3 - q1)
