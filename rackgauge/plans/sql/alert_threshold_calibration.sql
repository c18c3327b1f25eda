WITH sorted AS (
    SELECT sensor, list_sort(list(value)) AS levels, count(*) AS n_readings,
           count(*) FILTER (value < alert_low OR value > alert_high) AS n_current,
           unnest([1, 10, 50]) AS tail_per_mille
    FROM history JOIN sensor_types USING (sensor) GROUP BY sensor
),
proposed AS (
    SELECT *, n_readings * tail_per_mille // 1000 AS k,
           levels[k + 1] AS proposed_low, levels[n_readings - k] AS proposed_high
    FROM sorted
)
SELECT sensor, tail_per_mille, n_readings, proposed_low, proposed_high,
       len([v FOR v IN levels IF v < proposed_low OR v > proposed_high]) AS n_proposed, n_current
FROM proposed
