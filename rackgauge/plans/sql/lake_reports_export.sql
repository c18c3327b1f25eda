(SELECT 'top_hours' AS report, hour(event_time)::VARCHAR AS item, 'count' AS metric,
        count(*)::DOUBLE AS amount
 FROM history WHERE is_anomaly
 GROUP BY hour(event_time) ORDER BY amount DESC, hour(event_time) NULLS LAST LIMIT 5)
UNION ALL
SELECT 'global_stats', sensor,
       unnest(['mean_val', 'min_val', 'max_val', 'std_dev', 'anomaly_rate_pct']),
       unnest([avg(value), min(value), max(value), stddev_samp(value), 100 * avg(is_anomaly::INT)])
FROM history GROUP BY sensor
UNION ALL
SELECT 'temp_daily', dt::VARCHAR, unnest(['daily_mean', 'anomaly_count']),
       unnest([avg(value), count(*) FILTER (is_anomaly)])
FROM history WHERE sensor = 'temperature' GROUP BY dt
UNION ALL
SELECT 'pruning', 'all', 'n', count(*) FROM history WHERE value > 0
UNION ALL
SELECT 'pruning', 'pruned', 'n', count(*) FROM history
WHERE value > 0 AND sensor = 'temperature' AND year(dt) = (SELECT max(year(dt)) FROM history)
