SELECT row_number() OVER (ORDER BY count(*) DESC, location_id)::INTEGER AS place,
       location_id, zona, distrito, es_aeropuerto, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share
FROM fact_trips
JOIN dim_ubicacion ON ubicacion_id = ubicacion_recogida_id
GROUP BY location_id, zona, distrito, es_aeropuerto
QUALIFY place <= 20
