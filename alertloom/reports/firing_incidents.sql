SELECT incident_id, category_id, alertname, count(*) AS firing_count,
    min(starts_at) AS firing_since, bumped_at
FROM still_open JOIN alerts USING (incident_id)
WHERE status = 'firing' AND category_id IN (SELECT category_id FROM receivers)
GROUP BY ALL
