WITH facts AS ({{labelled_facts}}),
dates AS (SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date
          FROM facts),
days AS (
    SELECT pickup_date, count(viaje_id) AS trips, coalesce(sum(monto_total_usd), 0)::DECIMAL(20, 2) AS revenue
    FROM dates
    LEFT JOIN facts USING (pickup_date)
    GROUP BY pickup_date)
SELECT *,
       (SELECT IF(count(*) = 7, avg(o.revenue), NULL) FROM days o WHERE d.pickup_date - o.pickup_date BETWEEN 0 AND 6)
           AS mean_7d,
       (SELECT sum(o.revenue) FROM days o
        WHERE o.pickup_date BETWEEN date_trunc('month', d.pickup_date) AND d.pickup_date)::DECIMAL(20, 2)
           AS month_to_date,
       (revenue - (SELECT o.revenue FROM days o WHERE o.pickup_date = d.pickup_date - 7))::DECIMAL(20, 2) AS week_change
FROM days d
