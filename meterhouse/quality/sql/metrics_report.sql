SELECT unnest(['Distancia promedio (millas):', 'Duración promedio (minutos):', 'Monto total promedio ($):']) AS metrica,
       unnest([avg(distancia_millas), avg(duracion_minutos), avg(monto_total_usd)]) AS valor
FROM fact_trips
