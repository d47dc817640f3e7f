SELECT stage_id, CASE WHEN taken THEN 1 ELSE procesado END AS procesado,
       (taken AND reason IS NULL)::BIGINT AS new_facts, (taken AND reason IS NOT NULL)::BIGINT AS rejects
FROM ({{strictly_judged}})
