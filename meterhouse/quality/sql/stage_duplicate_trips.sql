SELECT stage_id, first_value(stage_id) OVER same AS original_stage_id, count(*) OVER same AS copies,
       archivo_origen IS NOT DISTINCT FROM first_value(archivo_origen) OVER same AS same_file
FROM stage_trips
WINDOW same AS (PARTITION BY {{trip_fields}}
                ORDER BY stage_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY stage_id <> original_stage_id
