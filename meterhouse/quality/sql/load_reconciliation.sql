SELECT archivo_origen,
       CASE WHEN procesado = 1 THEN 'earlier' WHEN NOT taken THEN 'pending'
            WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS outcome,
       count(*) AS trips, sum(total)::DECIMAL(20, 2) AS amount
FROM ({{strictly_judged}})
GROUP BY archivo_origen, outcome
