SELECT pickup_location_id AS location_id, pickup_time AS span_start, trips, revenue
FROM (SELECT *, count(*) OVER span AS trips, (sum(monto_total_usd) OVER span)::DECIMAL(20, 2) AS revenue
      FROM ({{labelled_facts}})
      WHERE pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL
      WINDOW span AS (PARTITION BY pickup_location_id ORDER BY pickup_time
                      RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING))
QUALIFY row_number() OVER (PARTITION BY pickup_location_id ORDER BY trips DESC, pickup_time) = 1
