SELECT source, window_start,
       count(*) FILTER (sensor = 'temperature') AS n_hot,
       count(*) FILTER (sensor = 'humidity') AS n_humid,
       max(value) FILTER (sensor = 'temperature') AS max_temperature,
       max(value) FILTER (sensor = 'humidity') AS max_humidity
FROM streamed_series WHERE is_anomaly AND window_end <= watermark
GROUP BY ALL HAVING n_hot > 0 AND n_humid > 0
