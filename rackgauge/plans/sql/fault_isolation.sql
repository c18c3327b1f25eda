WITH tagged AS (
    SELECT numbered.*, is_anomaly AND fault_start IS NOT NULL AS in_fault
    FROM numbered LEFT JOIN faults USING (sensor, source, run)
)
SELECT sensor, dt, count(*) FILTER (NOT is_anomaly) AS n_ok,
       count(*) FILTER (is_anomaly AND NOT in_fault) AS n_anomaly,
       count(*) FILTER (in_fault) AS n_fault,
       avg(value) AS mean_all, avg(value) FILTER (NOT in_fault) AS mean_without_faults
FROM tagged GROUP BY ALL
