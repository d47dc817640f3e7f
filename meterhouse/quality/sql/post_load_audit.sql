SELECT 'Pendientes:' AS etiqueta, pendientes AS cantidad, NULL::DOUBLE AS valor FROM ({{pending_count}})
UNION ALL SELECT mensaje, cantidad, NULL FROM ({{integrity_report}})
UNION ALL SELECT metrica, NULL, valor FROM ({{metrics_report}})
UNION ALL SELECT dimension, registros, NULL FROM ({{table_counts}})
