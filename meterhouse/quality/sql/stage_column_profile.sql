WITH texts AS (
    SELECT archivo_origen, coalesce('=' || COLUMNS(* EXCLUDE archivo_origen), 'null')
    FROM (SELECT archivo_origen, {{trip_fields}} FROM stage_trips)),
counts AS (
    SELECT archivo_origen, column_name, text, count(*) AS n
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE archivo_origen) INTO NAME column_name VALUE text)
    GROUP BY ALL)
SELECT archivo_origen, column_name, sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (text = 'null'), 0) AS null_count, count(*) FILTER (text <> 'null') AS distinct_count,
       coalesce(max(n) FILTER (text <> 'null'), 0) AS top_count
FROM counts
GROUP BY archivo_origen, column_name
