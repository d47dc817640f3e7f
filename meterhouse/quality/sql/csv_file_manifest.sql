WITH files AS (
    SELECT file_name,
           bool_or(line_no = 1 AND list_transform(v, lambda x, i: lower(ltrim(x, IF(i = 1, chr(65279), ''))))
                                   = {{trip_field_names}}) AS header_ok,
           count(*) FILTER (line_no > 1 AND is_blank) AS blank_lines
    FROM ({{split_lines}})
    GROUP BY file_name)
SELECT file_name, header_ok, count(line_no) AS data_lines, blank_lines,
       count(*) FILTER (len(v) < 18) AS short_lines, count(*) FILTER (len(v) > 18) AS long_lines,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM files
LEFT JOIN ({{parsed_lines}}) USING (file_name)
GROUP BY file_name, header_ok, blank_lines
