"""Ad hoc SQL queries over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.model import DERIVED_TABLES, STAR_TABLES
from meterhouse.sources.warehouse import Warehouse

# Shows how the seven tables join: loaded and pending trips by month, borough, vendor, payment method and rate.
EXAMPLE_STATEMENT = """
SELECT anio_mes, distrito, proveedor_nombre, metodo_pago_nombre, tarifa_tipo,
       count(viaje_id) AS loaded_trips,
       count(stage_id) AS waiting_trips,
       CAST(coalesce(sum(total), 0) AS DECIMAL(20, 2)) AS revenue
FROM (
    SELECT t.anio_mes, f.ubicacion_recogida_id AS ubicacion_id, f.proveedor_id, f.pago_id, f.tarifa_id,
           f.viaje_id, NULL AS stage_id, f.monto_total_usd AS total
    FROM fact_trips f
    JOIN dim_tiempo t ON t.tiempo_id = f.tiempo_recogida_id
    UNION ALL
    SELECT left(CAST(s.tpep_pickup_datetime AS STRING), 7), u.ubicacion_id, v.proveedor_id, p.pago_id, r.tarifa_id,
           NULL, s.stage_id, s.total_amount
    FROM stage_trips s
    JOIN dim_ubicacion u ON u.location_id = s.pulocationid
    JOIN dim_proveedor v ON v.vendor_id = s.vendorid
    JOIN dim_pago p ON p.payment_type = s.payment_type
    JOIN dim_tarifa r ON r.rate_code_id = s.ratecodeid
    WHERE s.procesado = 0
) trips
JOIN dim_ubicacion USING (ubicacion_id)
JOIN dim_proveedor USING (proveedor_id)
JOIN dim_pago USING (pago_id)
JOIN dim_tarifa USING (tarifa_id)
GROUP BY anio_mes, distrito, proveedor_nombre, metodo_pago_nombre, tarifa_tipo
"""


def register_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each stored table as a temporary view with the same name.

    Views for missing tables are dropped, since they could only refer to another warehouse.
    """
    for table in (*STAR_TABLES, *DERIVED_TABLES):
        if warehouse.exists(table):
            warehouse.read(table).createOrReplaceTempView(table.name)
        else:
            warehouse.spark.catalog.dropTempView(table.name)


def star_ad_hoc_sql(
    spark: SparkSession, folder: str, statement: str = EXAMPLE_STATEMENT
) -> DataFrame:
    """Run a Spark SQL statement against the warehouse tables."""
    register_views(Warehouse(spark, folder))
    return spark.sql(statement)
