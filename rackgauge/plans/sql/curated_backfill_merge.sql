WITH inserted AS (
    SELECT sensor, dt, source, "timestamp", value FROM streamed
    EXCEPT
    SELECT sensor, dt, source, "timestamp", value FROM history
)
SELECT sensor, dt, count(*) FILTER (origin = 'history') AS n_before,
       count(*) FILTER (origin = 'topic') AS n_offered,
       count(*) FILTER (origin = 'inserted') AS n_inserted, n_before + n_inserted AS n_after
FROM (SELECT origin, sensor, dt FROM history
      UNION ALL SELECT origin, sensor, dt FROM streamed
      UNION ALL SELECT 'inserted', sensor, dt FROM inserted)
GROUP BY sensor, dt
