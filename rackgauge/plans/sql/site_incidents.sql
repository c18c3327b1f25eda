WITH located AS (
    SELECT *, split_part(source, '-rack-', 1) AS site FROM faults WHERE contains(source, '-rack-')
),
compared AS (
    SELECT *,
           (SELECT count(*) FROM located AS b WHERE b.site = a.site
               AND a.fault_start BETWEEN b.fault_start AND b.fault_end) AS n_open,
           NOT EXISTS (SELECT 1 FROM located AS b WHERE b.site = a.site
               AND b.fault_start < a.fault_start AND b.fault_end >= a.fault_start) AS opens
    FROM located AS a
),
labelled AS (
    SELECT *, max(fault_start) FILTER (opens) OVER (PARTITION BY site ORDER BY fault_start)
                  AS incident_start
    FROM compared
)
SELECT site, incident_start, max(fault_end) AS incident_end, count(*) AS n_faults,
       count(DISTINCT source) AS n_sources, max(n_open) AS peak_faults
FROM labelled GROUP BY ALL
