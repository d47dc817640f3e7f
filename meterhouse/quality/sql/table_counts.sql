SELECT *
FROM (VALUES ('Dimensión tiempo:', (SELECT count(tiempo_id) FROM dim_tiempo)),
             ('Dimensión ubicación:', (SELECT count(ubicacion_id) FROM dim_ubicacion)),
             ('Dimensión pago:', (SELECT count(pago_id) FROM dim_pago)),
             ('Dimensión proveedor:', (SELECT count(proveedor_id) FROM dim_proveedor)),
             ('Dimensión tarifa:', (SELECT count(tarifa_id) FROM dim_tarifa)),
             ('Tabla de hechos:', (SELECT count(viaje_id) FROM fact_trips))) sizes(dimension, registros)
