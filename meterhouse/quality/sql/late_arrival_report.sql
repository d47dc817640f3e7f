WITH loads AS (
    SELECT pickup_date, creacion_fecha::DATE AS load_date, count(*) AS trips,
           sum(monto_total_usd)::DECIMAL(20, 2) AS revenue
    FROM ({{labelled_facts}})
    WHERE pickup_date IS NOT NULL AND creacion_fecha IS NOT NULL
    GROUP BY ALL)
SELECT pickup_date, load_date, (load_date - pickup_date)::INTEGER AS lag_days, trips, revenue,
       (SELECT sum(IF(o.load_date <= l.load_date, o.trips, 0)) / sum(o.trips)
        FROM loads o WHERE o.pickup_date = l.pickup_date) AS share_loaded
FROM loads l
