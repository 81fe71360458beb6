SELECT alertname, date_trunc('month', utc_start)::DATE AS month_start, count(*) AS episodes,
    count(duration) AS timed, count(*) FILTER (status = 'stale') AS stale,
    avg(duration) AS mean_seconds,
    list(duration ORDER BY duration)[(count(duration) + 1) // 2] AS median_seconds,
    list(duration ORDER BY duration)[(count(duration) * 9 + 9) // 10] AS p90_seconds
FROM episodes
WHERE has_incident
GROUP BY ALL
