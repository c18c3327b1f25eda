SELECT sensor, source, fault_start, fault_end, n_readings FROM faults f
WHERE NOT EXISTS (
    FROM fault_reports r
    WHERE r.sensor = f.sensor AND r.source = f.source AND started_at < ended_at
      AND epoch_us(started_at) <= epoch_us(fault_end) AND epoch_us(ended_at) > epoch_us(fault_start)
)
