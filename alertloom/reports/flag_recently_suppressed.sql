SELECT alert_id, incident_id, status,
    coalesce(silenced >= TIMESTAMP '2026-07-01' - INTERVAL 90 DAYS, false) AS recently_suppressed,
    silenced::DATE AS suppressed_on
FROM (SELECT *, last_suppressed_at AT TIME ZONE 'UTC' AS silenced FROM alerts)
