SELECT msg_partition, msg_offset, arrived_at, lower(hex(msg_key)) AS key_hex,
       octet_length(msg_value) AS n_bytes, sha256(msg_value) AS payload_sha256
FROM payloads WHERE origin = 'topic'
