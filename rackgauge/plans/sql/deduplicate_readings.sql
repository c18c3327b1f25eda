-- Any copy may give the unit and the flag. The library takes the one with the greatest.
SELECT named AS sensor, value, unit, "timestamp", source, anomaly, count(*) OVER copies AS n_copies
FROM history
WINDOW copies AS (PARTITION BY named, source, "timestamp", value)
QUALIFY row_number() OVER (copies ORDER BY unit DESC, anomaly DESC) = 1
