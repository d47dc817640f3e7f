SELECT CASE WHEN NOT s.taken THEN 'pending' WHEN s.reason IS NULL THEN 'loaded' ELSE 'rejected' END AS strict_outcome,
       CASE WHEN NOT l.taken THEN 'pending' WHEN l.loads THEN 'loaded' ELSE 'rejected' END AS lenient_outcome,
       count(*) AS trips, sum(s.total)::DECIMAL(20, 2) AS amount,
       sum(coalesce(s.congestion_surcharge, 0))::DECIMAL(20, 2) AS congestion
FROM ({{strictly_judged}}) s
JOIN ({{leniently_judged}}) l USING (stage_id)
WHERE s.procesado = 0
GROUP BY strict_outcome, lenient_outcome
