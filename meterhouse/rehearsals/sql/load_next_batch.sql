WITH judged AS (SELECT * FROM ({{strictly_judged}}) WHERE taken ORDER BY stage_id LIMIT 10000)
{{strict_facts}}
