WITH roles(column_name, dimension_name) AS (VALUES
    ('tiempo_recogida_id', 'dim_tiempo'), ('tiempo_destino_id', 'dim_tiempo'),
    ('ubicacion_recogida_id', 'dim_ubicacion'), ('ubicacion_destino_id', 'dim_ubicacion'),
    ('proveedor_id', 'dim_proveedor'), ('pago_id', 'dim_pago'), ('tarifa_id', 'dim_tarifa')),
members(dimension_name, id) AS (
    SELECT 'dim_tiempo', tiempo_id FROM dim_tiempo
    UNION ALL SELECT 'dim_ubicacion', ubicacion_id FROM dim_ubicacion
    UNION ALL SELECT 'dim_proveedor', proveedor_id FROM dim_proveedor
    UNION ALL SELECT 'dim_pago', pago_id FROM dim_pago
    UNION ALL SELECT 'dim_tarifa', tarifa_id FROM dim_tarifa),
broken AS (
    SELECT column_name, id, monto_total_usd
    FROM (UNPIVOT fact_trips ON COLUMNS('_id$') INTO NAME column_name VALUE id)
    JOIN roles USING (column_name)
    ANTI JOIN members USING (dimension_name, id))
SELECT column_name, dimension_name, count(id) AS orphan_facts, count(DISTINCT id) AS missing_keys,
       coalesce(sum(monto_total_usd), 0)::DECIMAL(20, 2) AS orphan_revenue
FROM roles
LEFT JOIN broken USING (column_name)
GROUP BY column_name, dimension_name
