SELECT level, sensor,
       CASE WHEN level <> 'all' AND contains(source, '-rack-')
            THEN split_part(source, '-rack-', 1) END AS site,
       CASE WHEN level = 'rack' THEN source END AS source,
       count(*) AS n_readings, avg(value) AS mean_val, min(value) AS min_val, max(value) AS max_val,
       stddev_samp(value) AS std_dev, 100 * avg(is_anomaly::INT) AS anomaly_rate_pct
FROM (SELECT *, unnest(['all', 'site', 'rack']) AS level FROM history)
GROUP BY ALL
