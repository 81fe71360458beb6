WITH met AS (
    SELECT alert_id, r.*,
        lag([r.status, r.description], 1, [a.status, a.description]) OVER in_order AS before,
        min(seq) FILTER (r.status = 'resolved') OVER in_order AS resolved_seq
    FROM alerts a JOIN routed r USING (incident_id, external_url, identifier)
    WHERE a.status IN ('firing', 'suppressed') AND r.status IN ('suppressed', 'resolved')
    WINDOW in_order AS (PARTITION BY alert_id ORDER BY seq)
),
last_writes AS (
    SELECT *, arg_max(received_at, seq) FILTER (status = 'suppressed') OVER same AS silenced_at
    FROM met
    WHERE [status, description] IS DISTINCT FROM before AND seq <= coalesce(resolved_seq, seq)
    WINDOW same AS (PARTITION BY alert_id)
    QUALIFY seq = max(seq) OVER same
)
SELECT alert_id, coalesce(w.status, a.status) AS status,
    IF(seq IS NULL, a.description, w.description) AS description,
    IF(seq IS NULL, a.ends_at, w.ends_at) AS ends_at,
    coalesce(silenced_at, last_suppressed_at) AS last_suppressed_at, seq AS changed_seq
FROM alerts a LEFT JOIN last_writes w USING (alert_id)
