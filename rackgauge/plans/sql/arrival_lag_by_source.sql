SELECT source, count(*) AS n_readings,
       list_sort(list(lag))[(count(*) * 50 + 99) // 100] AS median_lag_ms,
       list_sort(list(lag))[(count(*) * 95 + 99) // 100] AS p95_lag_ms,
       max(lag) AS max_lag_ms, count(*) FILTER (lag > 120000) AS n_late,
       count(*) FILTER (lag < 0) AS n_ahead
FROM (SELECT source, epoch_us(arrived_at) // 1000 - "timestamp" AS lag
      FROM streamed WHERE event_time IS NOT NULL)
GROUP BY source
