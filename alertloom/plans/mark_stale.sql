WITH active AS (FROM alerts WHERE status IN ('firing', 'suppressed')),
sweeps AS (
    SELECT alert_id, min(s.seq) AS stale_seq,
        arg_min(s.token IS DISTINCT FROM i.token, s.seq) AS is_foreign
    FROM active a
    JOIN incidents i ON i.incident_id = a.incident_id AND NOT closed
    JOIN accepted s ON s.kind = 'snapshot' AND s.external_url = a.external_url
    WHERE epoch_us(s.received_at) - epoch_us(a.starts_at) > 300e6 AND NOT EXISTS (
        FROM routed r
        WHERE r.seq = s.seq AND r.incident_id = a.incident_id AND r.identifier = a.identifier
            AND r.status IN ('firing', 'suppressed')
    )
    GROUP BY alert_id
)
SELECT alert_id, incident_id, IF(stale_seq IS NULL, status, 'stale') AS status, stale_seq,
    coalesce(is_foreign, false) AS foreign_sweep
FROM active LEFT JOIN sweeps USING (alert_id)
