WITH judged AS (SELECT * FROM ({{strictly_judged}}) WHERE taken)
{{strict_facts}}
