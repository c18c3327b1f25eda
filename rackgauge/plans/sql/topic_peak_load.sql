WITH counted AS (
    SELECT msg_partition, msg_value,
           date_trunc('hour', arrived_at) AS hour_start, date_trunc('second', arrived_at) AS instant,
           count(*) OVER (PARTITION BY instant) AS in_second,
           count(*) OVER (PARTITION BY hour_start, msg_partition) AS in_partition
    FROM payloads WHERE origin = 'topic'
)
SELECT hour_start, count(*) AS n_messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
       max(in_second) AS peak_per_second,
       first(instant ORDER BY in_second DESC, instant) AS peak_second,
       first(msg_partition ORDER BY in_partition DESC, msg_partition) AS busiest_partition,
       100 * max(in_partition) / count(*) AS busiest_share_pct
FROM counted GROUP BY hour_start
