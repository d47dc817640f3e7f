SELECT unnest(['Viajes sin tiempo de recogida válido:', 'Viajes sin ubicación de recogida válida:']) AS mensaje,
       unnest([count(*) - count(pickup_time), count(*) - count(pickup_location_id)]) AS cantidad
FROM ({{labelled_facts}})
