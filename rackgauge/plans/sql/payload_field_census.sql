WITH fields AS (
    SELECT messages.*, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS kind
    FROM messages, json_each(CASE WHEN NOT malformed THEN try(decode(msg_value)) END) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY msg_partition, msg_offset, member.key)
)
SELECT field, kind, count(*) AS n_messages,
       count(*) FILTER (kind <> 'null' AND CASE field
           WHEN 'sensor' THEN sensor IS NULL WHEN 'value' THEN value IS NULL
           WHEN 'unit' THEN unit IS NULL WHEN 'timestamp' THEN "timestamp" IS NULL
           WHEN 'source' THEN source IS NULL WHEN 'anomaly' THEN anomaly IS NULL
           ELSE true END) AS n_lost,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (FROM fields UNION ALL BY NAME SELECT *, 'malformed' AS kind FROM messages WHERE malformed)
GROUP BY field, kind
