WITH latest AS (SELECT sensor, source, "timestamp" AS ms, max(value) AS value
                FROM history_series GROUP BY ALL)
SELECT t.source, t."timestamp", t.value AS temperature,
       CASE WHEN t."timestamp" - h.ms <= 7200000 THEN h.value END AS humidity,
       CASE WHEN t."timestamp" - h.ms <= 7200000 THEN t."timestamp" - h.ms END AS humidity_age_ms,
       CASE WHEN t."timestamp" - p.ms <= 7200000 THEN p.value END AS pressure,
       CASE WHEN t."timestamp" - p.ms <= 7200000 THEN t."timestamp" - p.ms END AS pressure_age_ms
FROM (SELECT * FROM history_series WHERE sensor = 'temperature') AS t
ASOF LEFT JOIN (SELECT * FROM latest WHERE sensor = 'humidity') AS h
    ON t.source = h.source AND t."timestamp" >= h.ms
ASOF LEFT JOIN (SELECT * FROM latest WHERE sensor = 'pressure') AS p
    ON t.source = p.source AND t."timestamp" >= p.ms
