SELECT vendor_id, anio_mes, count(*) AS trips, count(*) FILTER (difference > 0) AS total_above,
       count(*) FILTER (difference < 0) AS total_below, sum(difference)::DECIMAL(20, 2) AS net_difference,
       max(abs(difference))::DECIMAL(20, 2) AS largest_difference
FROM (SELECT *, monto_total_usd - list_sum([tarifa_base_usd, recargo_usd, impuesto_mta_usd, propina_usd, peaje_usd,
                                            mejora_recargo_usd]) AS difference
      FROM ({{labelled_facts}}))
GROUP BY vendor_id, anio_mes
