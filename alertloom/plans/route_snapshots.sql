SELECT seq, pos, alertname, identifier, status, incident_id,
    CASE
        WHEN incident_id IS NULL THEN 'unmapped'
        WHEN incident_id IN (SELECT incident_id FROM still_open) THEN 'routed'
        ELSE 'frozen'
    END AS outcome
FROM observations LEFT JOIN routes USING (token, alertname)
WHERE kind = 'snapshot' AND is_accepted
