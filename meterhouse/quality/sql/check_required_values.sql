WITH staged AS (
    SELECT 'stage_trips' AS table_name, count(*) AS row_count,
           count(COLUMNS(['stage_id', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pulocationid', 'dolocationid',
                          'procesado']))
    FROM stage_trips),
zones AS (
    SELECT 'zone_lookup' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE service_zone)) FROM zone_lookup),
facts AS (
    SELECT 'fact_trips' AS table_name, count(*) AS row_count,
           count(COLUMNS('_id$|distancia_millas|duracion_minutos|tarifa_base_usd|monto_total_usd|pasajeros_cantidad'))
    FROM fact_trips)
SELECT table_name, column_name, row_count, row_count - filled AS violations, row_count = filled AS passed
FROM (UNPIVOT (FROM staged UNION ALL BY NAME FROM zones UNION ALL BY NAME FROM facts)
      ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
