WITH judged AS (
    SELECT *,
           [vendorid IS NULL, tpep_pickup_datetime IS NULL, tpep_dropoff_datetime IS NULL, passenger_count IS NULL,
            trip_distance IS NULL, ratecodeid IS NULL, store_and_fwd_flag IS NULL, pulocationid IS NULL,
            dolocationid IS NULL, payment_type IS NULL, fare_amount IS NULL, extra IS NULL, mta_tax IS NULL,
            tip_amount IS NULL, tolls_amount IS NULL, improvement_surcharge IS NULL, total_amount IS NULL,
            congestion_surcharge IS NULL] AS is_null,
           list_filter(range(1, 19), lambda i: is_null[i] AND v[i] NOT IN ('', '\N')) AS invalid
    FROM ({{parsed_lines}}))
SELECT file_name, line_no, len(v)::INTEGER AS field_count, len(invalid)::INTEGER AS invalid_fields,
       ({{trip_field_names}})[invalid[1]] AS first_invalid, line_text
FROM judged
WHERE len(v) <> 18 OR len(invalid) > 0
