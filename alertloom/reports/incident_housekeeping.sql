SELECT * FROM (
    SELECT incident_id,
        CASE
            WHEN closed AND firing > 0 THEN 'closed_while_firing'
            WHEN NOT closed AND incident_id NOT IN (SELECT incident_id FROM routes) THEN 'unrouted'
            WHEN NOT closed AND stored = 0 THEN 'no_episodes'
            WHEN NOT closed AND active_count = 0
                AND last_activity < TIMESTAMPTZ '2026-06-30 00:00:00+00' THEN 'ready_to_close'
        END AS finding,
        active_count, last_activity
    FROM (
        SELECT incident_id, closed, count(alert_id) AS stored,
            count(*) FILTER (status = 'firing') AS firing,
            count(*) FILTER (status IN ('firing', 'suppressed')) AS active_count,
            max(greatest(created_at, starts_at, ends_at)) AS last_activity
        FROM incidents LEFT JOIN alerts USING (incident_id)
        WHERE deleted_at IS NULL AND token IS NOT NULL
        GROUP BY ALL
    )
)
WHERE finding IS NOT NULL
