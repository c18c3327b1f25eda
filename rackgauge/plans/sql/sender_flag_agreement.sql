SELECT sensor, count(*) FILTER (anomaly IS NULL) AS n_no_flag,
       count(*) FILTER (is_anomaly AND anomaly) AS n_both,
       count(*) FILTER (is_anomaly AND NOT anomaly) AS n_rule_only,
       count(*) FILTER (NOT is_anomaly AND anomaly) AS n_sender_only,
       count(*) FILTER (NOT is_anomaly AND NOT anomaly) AS n_neither,
       100 * (n_both + n_neither) / nullif(count(anomaly), 0) AS agreement_pct
FROM history GROUP BY sensor
