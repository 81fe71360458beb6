SELECT (3 - grouping(category_id) - grouping(datacenter) - grouping(week_start))::INT AS detail,
    category_id, datacenter, week_start, count(*) AS episodes,
    count(*) FILTER (status IN ('firing', 'suppressed')) AS active,
    count(*) FILTER (status = 'resolved') AS resolved,
    count(*) FILTER (status = 'stale') AS stale,
    count(DISTINCT incident_id) AS incident_count
FROM (SELECT *, date_trunc('week', utc_start)::DATE AS week_start FROM episodes)
GROUP BY ROLLUP (category_id, datacenter, week_start)
