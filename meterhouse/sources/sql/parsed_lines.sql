-- Fragment: the data lines with their typed trip fields.
SELECT file_name, line_no, line_text, v,
       TRY_CAST(whole[1] AS BIGINT) AS vendorid,
       TRY_CAST(times[2] AS TIMESTAMP) AS tpep_pickup_datetime,
       TRY_CAST(times[3] AS TIMESTAMP) AS tpep_dropoff_datetime,
       TRY_CAST(whole[4] AS INTEGER) AS passenger_count,
       cents[5] AS trip_distance,
       TRY_CAST(whole[6] AS BIGINT) AS ratecodeid,
       CASE WHEN length(v[7]) = 1 THEN v[7] END AS store_and_fwd_flag,
       TRY_CAST(whole[8] AS BIGINT) AS pulocationid,
       TRY_CAST(whole[9] AS BIGINT) AS dolocationid,
       TRY_CAST(whole[10] AS BIGINT) AS payment_type,
       cents[11] AS fare_amount, cents[12] AS extra, cents[13] AS mta_tax, cents[14] AS tip_amount,
       cents[15] AS tolls_amount, cents[16] AS improvement_surcharge, cents[17] AS total_amount,
       cents[18] AS congestion_surcharge
FROM (
    SELECT *,
           list_transform(v, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN x END) AS whole,
           list_transform(v, lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                                            THEN TRY_CAST(x AS DECIMAL(10, 2)) END) AS cents,
           list_transform(v, lambda x: CASE WHEN x >= '0001' AND regexp_full_match(
               x, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN x END) AS times
    FROM ({{split_lines}})
    WHERE line_no > 1 AND NOT is_blank
)
