WITH RECURSIVE links AS (
    SELECT DISTINCT a.incident_id AS near, b.incident_id AS far
    FROM alerts a JOIN alerts b USING (external_url)
    WHERE abs(epoch_us(a.starts_at) - epoch_us(b.starts_at)) <= 300e6
),
reach AS (
    SELECT near AS incident_id, near AS origin FROM links GROUP BY near HAVING near = min(far)
    UNION
    SELECT far, origin FROM reach JOIN links ON near = incident_id WHERE far > origin
)
SELECT incident_id, outage_id, count(*) OVER outage AS incident_count,
    min(own_start) OVER outage AS first_start
FROM (SELECT incident_id, min(origin) AS outage_id FROM reach GROUP BY ALL)
JOIN (SELECT incident_id, min(starts_at) AS own_start FROM alerts GROUP BY ALL) USING (incident_id)
WINDOW outage AS (PARTITION BY outage_id)
