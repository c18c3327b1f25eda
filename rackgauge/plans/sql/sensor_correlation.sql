SELECT source, a.sensor AS sensor_a, b.sensor AS sensor_b, count(*) AS n_hours,
       CASE WHEN max(a.mean) - min(a.mean) >= 1e-6 AND max(b.mean) - min(b.mean) >= 1e-6
            THEN corr(a.mean, b.mean) END AS correlation
FROM hourly AS a JOIN hourly AS b USING (source, hour_start)
WHERE a.sensor < b.sensor
GROUP BY ALL HAVING n_hours >= 24
