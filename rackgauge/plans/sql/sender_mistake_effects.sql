WITH mended AS (
    SELECT t.sensor, r.sensor <> t.sensor AS renamed,
           r.unit <> t.unit
               AND (unit_factor IS NOT NULL OR lower(trim(r.unit, ' ')) = lower(t.unit)) AS converted,
           "timestamp" BETWEEN 1577836800 AND 2208988800
               OR "timestamp" BETWEEN 1577836800000000 AND 2208988800000000
               OR "timestamp" BETWEEN 1577836800000000000 AND 2208988800000000000 AS retimed,
           coalesce(round((value + unit_offset) * unit_factor, 2), value) AS new_value,
           (NOT renamed AND value > -100 AND value < 2000
               AND (value < alert_low OR value > alert_high)) IS TRUE AS alarmed,
           (new_value > -100 AND new_value < 2000
               AND (new_value < alert_low OR new_value > alert_high)) IS TRUE AS alarms
    FROM sensor_readings r
    JOIN sensor_types t ON lower(trim(r.sensor, ' ')) = lower(t.sensor)
    LEFT JOIN unit_conversions c ON c.sensor = t.sensor AND c.unit = r.unit AND r.unit <> t.unit
)
SELECT sensor, count(*) AS n_rows, count(*) FILTER (renamed) AS n_renamed,
       count(*) FILTER (converted) AS n_converted, count(*) FILTER (retimed) AS n_retimed,
       count(*) FILTER (alarmed AND NOT alarms) AS n_false_alarms,
       count(*) FILTER (alarms AND NOT alarmed) AS n_missed_alarms
FROM mended GROUP BY sensor
