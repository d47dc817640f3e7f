SELECT row_number() OVER (ORDER BY file_name, line_no) AS stage_id, {{trip_fields}},
       0 AS procesado, CAST(NULL AS TIMESTAMP) AS fecha_procesamiento,
       file_name AS archivo_origen, TIMESTAMP '2019-04-05' AS fecha_carga
FROM ({{parsed_lines}})
