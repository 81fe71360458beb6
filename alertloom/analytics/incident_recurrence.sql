SELECT token, alertname, count(*) AS incident_count, count(gap) AS recurrences,
    count(*) FILTER (gap <= 86400) AS within_a_day,
    min(gap) AS min_gap_seconds, avg(gap) AS mean_gap_seconds
FROM (
    SELECT i.token, i.alertname, (epoch_us(i.created_at) - epoch_us(p.closed_at)) / 1e6 AS gap
    FROM incidents i
    LEFT JOIN incidents p ON p.incident_id = i.prev_incident_id AND p.incident_id != i.incident_id
        AND p.closed AND p.closed_at <= i.created_at
)
WHERE token IS NOT NULL AND alertname IS NOT NULL
GROUP BY ALL
