SELECT * FROM stage_trips ORDER BY stage_id LIMIT 10
