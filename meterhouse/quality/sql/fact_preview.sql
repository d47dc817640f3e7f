SELECT * FROM fact_trips ORDER BY viaje_id LIMIT 5
