WITH listed(code, name, is_standard) AS (VALUES
    (1, 'Creative Mobile Technologies, LLC', true), (2, 'VeriFone Inc.', true),
    (0, 'Proveedor Desconocido', false), (4, 'Otro Proveedor', false))
SELECT vendor_id, proveedor_id, coalesce(name, proveedor_nombre) AS proveedor_nombre, creacion_fecha,
       CASE WHEN name <> v.proveedor_nombre THEN TIMESTAMP '2019-02-05'
            ELSE actualizacion_fecha END AS actualizacion_fecha
FROM dim_proveedor v
LEFT JOIN listed ON code = vendor_id AND is_standard
UNION ALL
SELECT code,
       (SELECT coalesce(max(proveedor_id), 0) FROM dim_proveedor) + row_number() OVER (ORDER BY is_standard DESC, code),
       name, TIMESTAMP '2019-02-05', TIMESTAMP '2019-02-05'
FROM listed
WHERE code NOT IN (SELECT vendor_id FROM dim_proveedor)
