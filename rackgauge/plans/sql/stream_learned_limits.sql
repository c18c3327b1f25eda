WITH limits AS (
    SELECT named, source,
           list_sort(list(value))[count(*) // 100 + 1] AS low_limit,
           list_sort(list(value))[count(*) - count(*) // 100] AS high_limit
    FROM history GROUP BY named, source HAVING count(*) >= 100
)
SELECT msg_partition, msg_offset, named AS sensor, source, value, low_limit, high_limit,
       CASE WHEN low_limit IS NULL THEN 'no_model' WHEN value < low_limit THEN 'low'
            WHEN value > high_limit THEN 'high' ELSE 'ok' END AS verdict
FROM streamed LEFT JOIN limits USING (named, source)
WHERE named IS NOT NULL AND source IS NOT NULL
