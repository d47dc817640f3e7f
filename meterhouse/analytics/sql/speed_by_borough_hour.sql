SELECT pickup_borough AS distrito, es_fin_semana, hora, count(*) FILTER (plausible) AS plausible_trips,
       count(*) FILTER (NOT plausible) AS implausible_trips,
       60 * sum(distancia_millas) FILTER (plausible) / sum(duracion_minutos) FILTER (plausible) AS mph
FROM (SELECT *, distancia_millas > 0 AND duracion_minutos > 0 AND 2 * distancia_millas <= 3 * duracion_minutos
                    AS plausible
      FROM ({{labelled_facts}}))
WHERE pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL
GROUP BY ALL
