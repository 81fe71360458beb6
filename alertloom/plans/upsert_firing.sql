WITH news AS (
    SELECT *, first(starts_at) OVER (same ORDER BY seq) AS first_start
    FROM routed
    WHERE kind = 'webhook' AND status = 'firing'
    WINDOW same AS (PARTITION BY incident_id, external_url, identifier)
    QUALIFY seq = max(seq) OVER same
),
written AS (
    SELECT alert_id, incident_id, external_url, identifier, n.status, n.datacenter, n.description,
        coalesce(a.starts_at, first_start) AS starts_at, n.ends_at, n.generator_url, n.link_url,
        n.link_text, last_suppressed_at
    FROM news n
    LEFT JOIN (FROM alerts WHERE status IN ('firing', 'suppressed')) a
        USING (incident_id, external_url, identifier)
),
changed AS (FROM written EXCEPT FROM alerts)
SELECT *, IF(alert_id IS NULL, 'inserted', 'updated') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM alerts ANTI JOIN changed USING (alert_id)
