SELECT count(DISTINCT year(dt)) AS n_years, max(year(dt))::INT AS latest_year,
       count(*) FILTER (value > 0) AS n_all,
       count(*) FILTER (value > 0 AND sensor = 'temperature' AND year(dt) = last_year) AS n_pruned
FROM (SELECT *, max(year(dt)) OVER () AS last_year FROM history)
