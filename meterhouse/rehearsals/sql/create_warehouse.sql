WITH tables(table_name, declared_columns, kept_rows) AS (VALUES
    ('stage_trips', 23, 0),
    ('fact_trips', 21, (SELECT count(*) FROM fact_trips)),
    ('dim_tiempo', 18, 0),
    ('dim_ubicacion', 8, (SELECT count(*) FROM dim_ubicacion)),
    ('dim_proveedor', 5, 0),
    ('dim_pago', 6, (SELECT count(*) FROM dim_pago)),
    ('dim_tarifa', 6, 0))
SELECT 'keep' AS run_mode, table_name, declared_columns, kept_rows AS row_count FROM tables
UNION ALL
SELECT 'replace', table_name, declared_columns, 0 FROM tables
