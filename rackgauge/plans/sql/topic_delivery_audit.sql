WITH compared AS (
    SELECT *,
           coalesce(msg_key IS NOT NULL
               AND "timestamp" // 1000 BETWEEN -62135596800 AND 253402300799, false) AS in_sequence,
           lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS last_offset,
           min(msg_offset) OVER (PARTITION BY msg_partition, msg_value) AS first_sent,
           lag("timestamp") OVER (
               PARTITION BY msg_partition, msg_key, in_sequence ORDER BY msg_offset
           ) AS last_time
    FROM messages
)
SELECT msg_partition, count(*) AS n_messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(msg_offset - compared.last_offset - 1), 0)::BIGINT AS n_missing,
       count(*) FILTER (msg_offset > compared.last_offset + 1) AS n_holes,
       count(msg_value) FILTER (msg_offset > first_sent) AS n_resent,
       count(sensor) FILTER (msg_key IS DISTINCT FROM encode(sensor)) AS n_wrong_key,
       count(*) FILTER (in_sequence AND "timestamp" < last_time) AS n_out_of_order
FROM compared GROUP BY msg_partition
