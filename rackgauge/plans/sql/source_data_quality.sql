SELECT source, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null_value,
       count(*) FILTER (NOT (value > -100 AND value < 2000)) AS n_implausible,
       count(*) - count(*) FILTER ("timestamp" // 1000 BETWEEN -62135596800 AND 253402300799)
           AS n_bad_time,
       count(*) FILTER (rules.unit IS NULL) AS n_unknown_sensor,
       count(rules.unit) FILTER (readings.unit IS DISTINCT FROM rules.unit) AS n_wrong_unit,
       count(*) - count(DISTINCT (sensor, "timestamp", value)) AS n_resent,
       100 * count(*) FILTER (value > -100 AND value < 2000) / count(*) AS kept_pct
FROM sensor_readings AS readings LEFT JOIN sensor_types AS rules USING (sensor)
GROUP BY source
