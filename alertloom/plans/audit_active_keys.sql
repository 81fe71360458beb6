SELECT incident_id, external_url, identifier, count(*) AS active_count,
    count(*) FILTER (status = 'firing') AS firing_count,
    min(alert_id) AS first_alert_id, max(alert_id) AS last_alert_id
FROM alerts
WHERE status IN ('firing', 'suppressed')
GROUP BY ALL
HAVING count(*) > 1
