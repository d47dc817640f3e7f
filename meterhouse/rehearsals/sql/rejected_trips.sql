SELECT stage_id, reason, archivo_origen, total_amount
FROM ({{strictly_judged}})
WHERE taken AND reason IS NOT NULL
