WITH listed(code, name, description) AS (VALUES
    (1, 'Estándar', 'Tarifa regular'), (2, 'JFK', 'Tarifa fija para JFK'), (3, 'Newark', 'Tarifa Newark'),
    (4, 'Nassau o Westchester', 'Fuera de la ciudad'), (5, 'Tarifa negociada', 'Precio acordado'),
    (6, 'Viaje compartido', 'Múltiples pasajeros'), (99, 'Desconocido', NULL))
SELECT rate_code_id, tarifa_id, coalesce(name, tarifa_tipo) AS tarifa_tipo, tarifa_descripcion, creacion_fecha,
       CASE WHEN name <> r.tarifa_tipo THEN TIMESTAMP '2019-02-05' ELSE actualizacion_fecha END AS actualizacion_fecha
FROM dim_tarifa r
LEFT JOIN listed ON code = rate_code_id AND code <> 99
UNION ALL
SELECT code, (SELECT coalesce(max(tarifa_id), 0) FROM dim_tarifa) + row_number() OVER (ORDER BY code),
       name, description, TIMESTAMP '2019-02-05', TIMESTAMP '2019-02-05'
FROM listed
WHERE code NOT IN (SELECT rate_code_id FROM dim_tarifa)
