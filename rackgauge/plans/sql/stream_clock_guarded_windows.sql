WITH arrivals AS (
    SELECT sensor, value, is_anomaly, event_time, window_start, window_end,
           window_end + INTERVAL 2 MINUTE AS closes_at, arrived_at::DATE AS batch
    FROM streamed
    WHERE "timestamp" <= epoch_us(arrived_at) // 1000 + 120000
),
batches AS (SELECT batch, max(event_time) AS last_time FROM arrivals GROUP BY batch),
horizons AS (
    SELECT batch, (SELECT max(last_time) FROM batches) AS newest,
           (SELECT max(last_time) FROM batches WHERE batch < own.batch) AS newest_before
    FROM batches AS own
),
staged AS (FROM arrivals JOIN horizons USING (batch))
SELECT sensor, window_start, window_end, avg(value) AS mean, min(value) AS min, max(value) AS max,
       count(*) AS obs_count, count(*) FILTER (is_anomaly) AS anomaly_count
FROM staged
WHERE closes_at <= newest AND (newest_before IS NULL OR closes_at > newest_before)
GROUP BY ALL
