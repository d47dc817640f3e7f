WITH listed(code, name) AS (VALUES
    (1, 'Tarjeta de crédito'), (2, 'Efectivo'), (3, 'Sin cargo'), (4, 'Disputa'), (5, 'Desconocido'),
    (6, 'Viaje anulado'))
SELECT payment_type, pago_id, coalesce(name, metodo_pago_nombre) AS metodo_pago_nombre, es_electronico, creacion_fecha,
       CASE WHEN name <> p.metodo_pago_nombre THEN TIMESTAMP '2019-02-05'
            ELSE actualizacion_fecha END AS actualizacion_fecha
FROM dim_pago p
LEFT JOIN listed ON code = payment_type
UNION ALL
SELECT code, (SELECT coalesce(max(pago_id), 0) FROM dim_pago) + row_number() OVER (ORDER BY code),
       name, (code = 1)::INTEGER, TIMESTAMP '2019-02-05', TIMESTAMP '2019-02-05'
FROM listed
WHERE code NOT IN (SELECT payment_type FROM dim_pago)
