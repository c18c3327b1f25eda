SELECT sensor, source, fault_start, fault_end, n_readings FROM faults
