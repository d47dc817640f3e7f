SELECT pickup_date, count(*) AS trips, sum(monto_total_usd)::DECIMAL(20, 2) AS revenue
FROM ({{labelled_facts}})
GROUP BY pickup_date
