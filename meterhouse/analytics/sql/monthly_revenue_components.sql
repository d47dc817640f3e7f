WITH months AS (
    SELECT anio_mes, coalesce(sum(COLUMNS('_usd$')), 0)
    FROM fact_trips
    JOIN dim_tiempo ON tiempo_id = tiempo_recogida_id
    GROUP BY anio_mes),
explained AS (
    SELECT *, monto_total_usd - tarifa_base_usd - recargo_usd - impuesto_mta_usd - propina_usd - peaje_usd
                  - mejora_recargo_usd AS unexplained
    FROM months)
SELECT anio_mes, component, dollars::DECIMAL(20, 2) AS amount, dollars / nullif(monto_total_usd, 0) AS revenue_share
FROM (UNPIVOT explained ON COLUMNS(* EXCLUDE (anio_mes, monto_total_usd)) INTO NAME component VALUE dollars)
