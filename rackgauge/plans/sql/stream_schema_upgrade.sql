WITH upgraded AS (
    SELECT sensor, dt, value,
           CASE WHEN arrived_at >= '2025-01-07' THEN decode(msg_value) END AS object,
           object ->> 'fw' AS fw,
           CASE WHEN json_type(object, '$.battery.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (object ->> '$.battery.value')::DOUBLE END AS charge
    FROM streamed
)
SELECT sensor, dt, fw, count(*) AS n_readings, avg(value) AS mean_val,
       min(charge) FILTER (isfinite(charge)) AS min_battery
FROM upgraded GROUP BY ALL
