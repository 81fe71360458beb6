WITH steps AS (
    SELECT *, epoch_us(starts_at) - lag(epoch_us(starts_at)) OVER (
        PARTITION BY external_url ORDER BY starts_at, alert_id) AS pause
    FROM alerts
),
runs AS (
    SELECT *, count(*) FILTER (pause > 300e6) OVER (
        PARTITION BY external_url ORDER BY starts_at, alert_id) AS run
    FROM steps
)
SELECT external_url, min(starts_at) AS first_start, max(starts_at) AS last_start,
    count(*) AS episodes, count(DISTINCT incident_id) AS incident_count,
    count(DISTINCT identifier) AS identifier_count,
    first(alert_id ORDER BY starts_at, alert_id) AS first_alert_id
FROM runs
GROUP BY external_url, run
HAVING count(*) >= 10
