SELECT batch_no, min(stage_id) AS first_stage_id, max(stage_id) AS last_stage_id, count(*) AS taken,
       count(*) FILTER (reason IS NULL) AS loaded, count(reason) AS rejected,
       coalesce(sum(total) FILTER (reason IS NULL), 0)::DECIMAL(20, 2) AS loaded_total
FROM (SELECT *, (row_number() OVER (ORDER BY stage_id) + 9999) // 10000 AS batch_no
      FROM ({{strictly_judged}})
      WHERE taken)
GROUP BY batch_no
