WITH staged AS (SELECT *, {{trip_measures}} FROM ({{parsed_lines}})),
vendors(vendorid, proveedor_nombre) AS (VALUES
    (0, 'Proveedor Desconocido'), (1, 'Creative Mobile Technologies, LLC'), (2, 'VeriFone Inc.'), (4, 'Otro Proveedor'))
SELECT proveedor_nombre, count(*) AS total_viajes, {{mean_total_in_cents}} AS tarifa_promedio
FROM staged
JOIN vendors USING (vendorid)
WHERE complete AND fits_leniently
  AND least(pickup_minute, dropoff_minute) >= '2019-02-01' AND greatest(pickup_minute, dropoff_minute) < '2019-04-01'
  AND coalesce(payment_type, 5) BETWEEN 1 AND 6 AND coalesce(ratecodeid, 99) IN (1, 2, 3, 4, 5, 6, 99)
GROUP BY proveedor_nombre
ORDER BY total_viajes DESC, proveedor_nombre
