WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY token, alertname, external_url, identifier ORDER BY epoch_us(starts_at)
        RANGE 3600000000 PRECEDING) AS starts
    FROM (SELECT DISTINCT token, alertname, external_url, identifier, starts_at FROM episodes)
)
SELECT token, alertname, external_url, identifier, max(starts) AS peak_starts,
    first(starts_at ORDER BY starts DESC, starts_at) AS peak_at,
    count(DISTINCT starts_at) AS total_starts, count(DISTINCT incident_id) AS incident_count
FROM episodes JOIN counted USING (token, alertname, external_url, identifier, starts_at)
GROUP BY ALL
HAVING peak_starts >= 3
