SELECT sensor, rules.unit IS NOT NULL AS listed, rules.unit, count(sent) AS n_readings,
       count(DISTINCT source) AS n_sources,
       CASE WHEN rules.unit IS NOT NULL
            THEN count(sent) FILTER (readings.unit IS DISTINCT FROM rules.unit) END AS n_other_unit
FROM (SELECT nullif(sensor, '') AS sensor, source, unit, 1 AS sent FROM sensor_readings) AS readings
FULL JOIN sensor_types AS rules USING (sensor)
GROUP BY sensor, rules.unit
