SELECT seq, token, alertname, incident_id AS routed_incident_id,
    CASE
        WHEN incident_id IN (SELECT incident_id FROM still_open) THEN 'update'
        WHEN status = 'resolved' THEN 'ignore'
        ELSE 'create'
    END AS decision
FROM accepted LEFT JOIN routes USING (token, alertname)
WHERE kind = 'webhook'
