-- Fragment: every archived line with the list of its values. Commas inside quotes are masked before the split.
SELECT file_name, line_no, line_text, trim(content, ' ') = '' AS is_blank,
       list_transform(
           string_split(
               array_to_string(
                   list_transform(string_split(content, '"'),
                                  lambda piece, i: CASE WHEN i % 2 = 0 THEN replace(piece, ',', chr(1)) ELSE piece END),
                   ''),
               ','),
           lambda field: replace(trim(field, ' '), chr(1), ',')) AS v
FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS content FROM trip_lines)
