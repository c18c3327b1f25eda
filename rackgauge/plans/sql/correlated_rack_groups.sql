WITH RECURSIVE means AS (
    SELECT source, split_part(source, '-rack-', 1) AS site, hour_start, avg(value) AS mean
    FROM history_series
    WHERE sensor = 'temperature' AND value BETWEEN 15 AND 45 AND contains(source, '-rack-')
    GROUP BY ALL
),
links AS (
    SELECT a.source AS one, b.source AS other
    FROM means AS a JOIN means AS b USING (site, hour_start) WHERE a.source <> b.source
    GROUP BY ALL
    HAVING count(*) >= 24 AND stddev_pop(a.mean) > 1e-9 AND stddev_pop(b.mean) > 1e-9
       AND corr(a.mean, b.mean) >= 0.7
),
reach AS (
    SELECT source, site, source AS reached FROM means
    UNION
    SELECT source, site, other FROM reach JOIN links ON reached = one
)
SELECT source, site, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = source) AS n_links
FROM reach GROUP BY source, site
