SELECT sensor, value, unit, "timestamp", source, anomaly, event_time, is_anomaly,
       year(dt)::INT AS event_year, month(dt)::INT AS event_month, day(dt)::INT AS event_day
FROM streamed
