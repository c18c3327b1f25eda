SELECT sensor,
       CASE WHEN contains(source, '-rack-') THEN split_part(source, '-rack-', 1) END AS site,
       hour(event_time)::INT AS h, count(*) AS n_readings, avg(value) AS mean_val,
       100 * avg(is_anomaly::INT) AS anomaly_rate_pct,
       list_sort(list(value))[(count(*) * 10 + 99) // 100] AS p10,
       list_sort(list(value))[(count(*) * 50 + 99) // 100] AS p50,
       list_sort(list(value))[(count(*) * 90 + 99) // 100] AS p90
FROM history_series GROUP BY ALL
