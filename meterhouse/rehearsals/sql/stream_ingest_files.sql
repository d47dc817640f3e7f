SELECT file_name AS archivo_origen, {{trip_fields}}
FROM ({{parsed_lines}})
