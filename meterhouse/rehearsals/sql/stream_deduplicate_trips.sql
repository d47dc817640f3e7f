SELECT DISTINCT {{trip_fields}}
FROM stage_trips
