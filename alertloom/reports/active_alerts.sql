SELECT alert_id, incident_id, alertname, external_url, identifier, status, datacenter,
    (epoch_us(TIMESTAMP '2026-07-01') - epoch_us(starts_at)) / 1e6 AS age_seconds
FROM alerts JOIN still_open USING (incident_id)
WHERE status IN ('firing', 'suppressed')
