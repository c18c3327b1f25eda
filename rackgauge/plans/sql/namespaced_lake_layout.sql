SELECT 'raw' AS zone,
       strftime(arrived_at, 'source=kafka/topic=sensor-events/year=%Y/month=%m/day=%d/hour=%H')
           AS folder,
       count(*) AS n_rows
FROM messages GROUP BY ALL
UNION ALL
SELECT 'curated',
       'domain=iot/sensor_type=' || coalesce(sensor, 'null')
           || coalesce(strftime(dt, '/year=%Y/month=%m/day=%d'), '/year=null/month=null/day=null'),
       count(*)
FROM streamed GROUP BY ALL
UNION ALL
SELECT 'consumption',
       'use_case=sensor_averages/sensor_type=' || coalesce(sensor, 'null')
           || strftime(dt, '/year=%Y/month=%m'),
       count(DISTINCT window_start)
FROM streamed WHERE event_time IS NOT NULL GROUP BY ALL
