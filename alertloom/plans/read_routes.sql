SELECT r.token, r.alertname, r.incident_id,
    CASE
        WHEN i.incident_id IS NULL THEN 'missing'
        WHEN deleted_at IS NOT NULL THEN 'deleted'
        WHEN closed THEN 'closed'
        ELSE 'open'
    END AS route_state,
    EXISTS (
        FROM incidents n
        WHERE n.token = r.token AND n.alertname = r.alertname AND n.incident_id > r.incident_id
    ) AS superseded
FROM routes r LEFT JOIN incidents i ON i.incident_id = r.incident_id
