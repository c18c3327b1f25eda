SELECT dt, avg(value) AS daily_mean, count(*) FILTER (value > 35) AS anomaly_count
FROM history WHERE sensor = 'temperature' GROUP BY dt
