WITH announced AS (FROM observations WHERE is_accepted AND kind = 'webhook')
SELECT token, external_url, alertname, identifier, starts_at, count(DISTINCT seq) AS snapshot_count,
    min(received_at) AS first_seen, max(received_at) AS last_seen,
    EXISTS (FROM announced w WHERE w.token = o.token AND w.alertname = o.alertname)
        AS rule_ever_notified
FROM observations o
ANTI JOIN announced USING (token, external_url, alertname, identifier, starts_at)
WHERE is_accepted AND kind = 'snapshot' AND status = 'firing' AND alertname IS NOT NULL
GROUP BY token, external_url, alertname, identifier, starts_at
